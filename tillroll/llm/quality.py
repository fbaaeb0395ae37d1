"""Rule-based quality filtering, with a ledger of each document's text metrics and bitmask of failed rules.

Metrics are computed once per text. A policy is a named set of rules, and therefore also a bitmask. Once the ledger is
stored, new policies and rule ablations can be evaluated from it without rereading the text. Everything here uses
built-in Spark expressions, and computing the metrics requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import packed, unpack_row
from tillroll.llm.words import WORD
from tillroll.operators.frames import with_column_computed_once

WINDOW_WORDS = 3

# Failure condition for each rule. A rule's position determines its bit in stored ledgers, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "words_too_short": "word_chars < 2 * n_words",
    "words_too_long": "word_chars > 15 * n_words",
    "shouting": "100 * n_shouted > 25 * n_words",
    "too_few_letters": "100 * n_letters < 60 * word_chars",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. Published versions are immutable; any change requires a new version."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[rule] for rule in self.rules})

    def violations(self) -> Column:
        """Return a ledger row's `failures` bitmask, restricted to this policy's rules."""
        return F.col("failures").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        return self.violations() == 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "too_many_symbols",
        "repeated_lines",
        "words_too_short",
        "words_too_long",
        "shouting",
        "too_few_letters",
    ),
)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, the metrics of its full text, and a `failures` bitmask of the rules it fails.

    Words are delimited by ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in words),
    `n_letters`, `n_symbols` (any of `#*$%&|<>`), `n_shouted` (runs of two or more uppercase letters), `n_lines`
    (non-blank lines), `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in a
    word trigram that occurs more than once).

    Null or empty text has 0 for every metric and fails `too_few_words`. Long texts incur a sort of their words. Rows
    are processed independently, so duplicate rows and null ids pass through. Other columns are ignored.
    """
    return _evaluate_rules(docs.select("doc_id", "text")).select(
        "doc_id", "measured.*", "failures"
    )


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write the ledger as Parquet to the new directory `path`, and return a DataFrame that reads it back."""
    ledger = build_ledger(docs)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add `kept` (whether the policy accepts the row) and `policy` (the policy version) to the ledger."""
    return ledger.withColumns(
        {"kept": policy.accepts(), "policy": F.lit(policy.version)}
    )


def accepted(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that the policy accepts, with all columns unchanged, in a single pass with no shuffle."""
    return unpack_row(_evaluate_rules(packed(docs, "text")).filter(policy.accepts()))


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY)
) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those recovered by removing only that rule.

    `always_with` is a bitmask of the policy's other rules that every failing document also fails; a nonzero value means
    the rule is redundant. The ledger is pre-aggregated to one row per distinct `failures` bitmask.
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(*map(F.lit, (policy.version, rule, policy.mask, RULE_BITS[rule])))
        for policy in policies
        for rule in policy.rules
    ]
    violations = F.col("failures").bitwiseAND(F.col("mask"))
    rule_bit = F.col("bit")
    fails_rule = violations.bitwiseAND(rule_bit) != 0
    is_only_failure = violations == rule_bit
    return (
        failure_counts.select(
            "*", F.inline(F.array(*policy_rules)).alias("policy", "rule", "mask", "bit")
        )
        .groupBy("policy", "rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias("failing"),
            F.sum(F.when(is_only_failure, F.col("documents")).otherwise(0)).alias(
                "regained_documents"
            ),
            F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            F.bit_and(F.when(fails_rule, violations.bitwiseXOR(rule_bit))).alias(
                "always_with"
            ),
        )
    )


def _evaluate_rules(df: DataFrame) -> DataFrame:
    """Add the `measured` metrics struct and the `failures` bitmask, both computed from `text`."""
    with_metrics = with_column_computed_once(
        df, "measured", _compute_text_metrics(F.coalesce("text", F.lit("")))
    )
    failures = sum(
        F.when(F.expr(condition), RULE_BITS[rule]).otherwise(0)
        for rule, condition in RULES.items()
    )
    return with_metrics.select("*", "measured.*").withColumn(
        "failures", failures.cast("long")
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.concat_ws("", words))
        non_letter_chars = F.length(
            F.concat_ws("", _extract_matches(text, r"[^\p{L}\p{M}\x20\x09-\x0D]+"))
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_letters": word_chars - non_letter_chars,
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_shouted": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        _extract_matches(text, WORD),
        lambda words: _let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. A cheap sort of hashes finds candidates, which are then compared by their text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hash_and_start = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32).bitwiseOR(start),
    )
    candidate_starts = F.transform(
        _find_duplicate_entries(hash_and_start, lambda entry: F.shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(2**32 - 1).cast("int"),
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        ),
    )
    repeated_positions = F.transform(
        _find_duplicate_entries(candidate_ngrams, lambda entry: entry["window"]),
        lambda entry: F.sequence(entry["start"], entry["start"] + (WINDOW_WORDS - 1)),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS,
        F.size(F.array_distinct(F.flatten(repeated_positions))),
    ).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, index - 1))) | (
                key(entry) == key(F.get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let(F.sort_array(entries), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `body` to it. Used directly in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)

"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
SYLLABLES = "ka lo mi ren sta ve tor un bel di sha pro en tu ga".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\x0b\x0c\r\n ",
    "one",
    "  two  words  ",
    "Straße ÉCOLE İstanbul ΟΔΟΣ é ́x",
    "no break  em 　wide\u0085next \x1c\x1f \x00nul",
    "日本語の文章 🙂🙂 it's we'll 'S 12345 <|endoftext|>",
    "line\r\nline\n\n\nline \n",
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from random synthetic words. Short words tend to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at `positions` with placeholders built from `tag` and the position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one whose name needs quoting."""
    names = "row key result line place lost measured failures position size root pivot repeat copies _salt a.b".split()
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}

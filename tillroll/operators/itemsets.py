"""Frequent itemset mining and association rules for itemsets of any size."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import Baskets, materialize_baskets
from tillroll.operators.frames import union_all
from tillroll.operators.joins import join_many_to_many_skewed, join_lookup
from tillroll.operators.pairs import find_frequent_pairs
from tillroll.scratch import MaterializedTable, materialize

MIN_SUPPORT_COUNT = 10
MIN_SUPPORT_RATIO = Fraction(1, 500)


def frequent_itemsets(
    lines: DataFrame,
    min_baskets: int = MIN_SUPPORT_COUNT,
    min_share: Fraction = MIN_SUPPORT_RATIO,
) -> DataFrame:
    """Return the itemsets that occur in at least `min_baskets` baskets and at least `min_share` of all baskets."""
    baskets = materialize_baskets(lines)
    return mine_itemsets(baskets, baskets.support(min_baskets, min_share)).select(
        _format_itemset(F.col("items")).alias("items"),
        F.size("items").alias("item_count"),
        "order_count",
        (F.col("order_count") / baskets.count).alias("support"),
    )


def association_rules(
    lines: DataFrame,
    min_lift: float = 2,
    min_baskets: int = MIN_SUPPORT_COUNT,
    min_share: Fraction = MIN_SUPPORT_RATIO,
) -> DataFrame:
    """Generate `antecedent` -> `consequent` rules for cart recommendations, with their `confidence` and `lift`.

    Rules are derived from frequent itemsets and must have a lift of at least `min_lift`.
    """
    baskets = materialize_baskets(lines)
    itemsets = mine_itemsets(baskets, baskets.support(min_baskets, min_share))
    rules = (
        itemsets.select("*", F.explode("items").alias("product_id"))
        .withColumn("antecedent", F.array_remove("items", F.col("product_id")))
        .join(itemsets.toDF("antecedent", "antecedent_count"), "antecedent")
    )
    joint_count = F.col("order_count").cast("double")
    scored = join_lookup(
        rules, baskets.popularity.frame, "product_id", baskets.popularity.rows
    ).select(
        _format_itemset(F.col("antecedent")).alias("antecedent"),
        F.col("product_id").alias("consequent"),
        "order_count",
        (joint_count / F.col("antecedent_count")).alias("confidence"),
        (
            joint_count
            * baskets.count
            / (F.col("antecedent_count").cast("double") * F.col("baskets"))
        ).alias("lift"),
    )
    return scored.filter(F.col("lift") >= min_lift)


def mine_itemsets(baskets: Baskets, support: int) -> DataFrame:
    """Return the `items` (sorted ascending) and `order_count` of each itemset found in at least `support` baskets.

    Itemsets grow by one product per pass. Each row of the working table holds a frequent `prefix` from one basket and
    the `rest` of that basket, pruned to the known frequent extensions of the prefix. Counting uses regular
    aggregations, which combine map-side and can spill to disk; FP-growth would need each product's entire conditional
    tree in one task's memory. Bulk baskets are never collected into arrays: they have one row per frequent itemset.
    """
    frequent_items = baskets.popularity.frame.filter(F.col("baskets") >= support)
    pairs = find_frequent_pairs(baskets, lambda a, b: F.lit(support))
    level = materialize(
        pairs.select(
            F.array("product_a").alias("prefix"),
            F.col("product_b").alias("last"),
            F.col("pair_orders").alias("count"),
        ),
        "itemsets",
    )
    results = [
        frequent_items.select(
            F.array("product_id").alias("items"), F.col("baskets").alias("order_count")
        )
    ]
    paired_items = level.frame.select(
        F.explode(F.array_append("prefix", F.col("last"))).alias("product_id")
    ).distinct()
    pruned_baskets = baskets.narrowed_to(materialize(paired_items, "paired-products"))
    occurrences = pruned_baskets.select(
        F.array().alias("prefix"), F.col("products.product_id").alias("rest")
    )
    bulk_occurrences = (
        None
        if baskets.bulk is None
        else _find_bulk_pair_occurrences(baskets.bulk, level.frame)
    )
    previous_tables: list[MaterializedTable] = []
    while level.rows:
        results.append(
            level.frame.select(F.array_append("prefix", F.col("last")), "count").toDF(
                "items", "order_count"
            )
        )
        current_tables = [
            materialize(
                _prune_infrequent_extensions(_extend_prefixes(occurrences), level),
                "itemset-occurrences",
            )
        ]
        occurrences = current_tables[0].frame
        candidates = _extend_prefixes(occurrences).select(
            "prefix", F.explode("rest").alias("last")
        )
        if bulk_occurrences is not None:
            current_tables.append(
                materialize(
                    _filter_frequent_bulk_itemsets(bulk_occurrences, level),
                    "bulk-occurrences",
                )
            )
            bulk_occurrences = _extend_bulk_itemsets(current_tables[1].frame)
            candidates = candidates.union(bulk_occurrences.select("prefix", "last"))
        for table in previous_tables:
            table.discard()
        previous_tables = current_tables
        level = materialize(
            candidates.groupBy("prefix", "last")
            .count()
            .filter(F.col("count") >= support),
            "itemsets",
        )
    for table in previous_tables:
        table.discard()
    return union_all(*results)


def _find_bulk_pair_occurrences(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per frequent pair in each bulk order. Joining to known pairs avoids enumerating all pairs."""
    pairs_by_first_item = pairs.select(
        F.col("prefix")[0].alias("product_id"), "prefix", "last"
    )
    candidates = join_many_to_many_skewed(items, pairs_by_first_item, ["product_id"])
    return candidates.join(items.toDF("order_id", "last"), ["order_id", "last"], "semi")


def _filter_frequent_bulk_itemsets(
    occurrences: DataFrame, level: MaterializedTable
) -> DataFrame:
    items = F.array_append("prefix", F.col("last")).alias("items")
    candidates = occurrences.select("order_id", "prefix", "last", items)
    return join_lookup(
        candidates, level.frame.select(items), "items", level.rows, "semi"
    ).drop("items")


def _extend_bulk_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidates by self-joining each order's frequent itemsets that differ only in their last product."""
    extensions = occurrences.withColumnRenamed("last", "next")
    joined = join_many_to_many_skewed(
        occurrences, extensions, ["order_id", "prefix"]
    ).filter(F.col("last") < F.col("next"))
    return joined.select(
        "order_id", F.array_append("prefix", F.col("last")), "next"
    ).toDF("order_id", "prefix", "last")


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Emit one row per product in `rest`, appending it to the prefix and keeping only later products in `rest`."""
    return occurrences.select(
        "prefix", "rest", F.posexplode("rest").alias("place", "next")
    ).select(
        F.concat("prefix", F.array("next")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
    )


def _prune_infrequent_extensions(
    occurrences: DataFrame, level: MaterializedTable
) -> DataFrame:
    """Filter `rest` to frequent extensions of the prefix. At least two are needed to form a larger itemset."""
    extensions = level.frame.groupBy("prefix").agg(
        F.collect_list("last").alias("extensions")
    )
    return (
        join_lookup(
            occurrences,
            extensions.filter(F.size("extensions") >= 2),
            "prefix",
            level.rows,
        )
        .select("prefix", F.array_intersect("rest", "extensions").alias("rest"))
        .filter(F.size("rest") >= 2)
    )


def _format_itemset(items: Column) -> Column:
    return F.array_join(items.cast("array<string>"), ",")

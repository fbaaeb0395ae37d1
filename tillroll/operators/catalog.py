"""Track how product names and categories on ingested lines change over time and drift from the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.ranking import desc_with_tiebreakers, top_n_per_group

CATEGORY_COLUMNS = ("aisle_id", "aisle", "department_id", "department")


def catalog_drift_audit(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ordered products that are missing from the catalog or whose lines differ from it in name or category.

    Mismatched lines split one product or aisle across several mart rows.
    """
    variants = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "product_name", *CATEGORY_COLUMNS)
        .agg(F.count("*").alias("lines"))
    )
    catalog_entries = catalog.select(
        "product_id",
        F.col("product_name").alias("listed_name"),
        F.struct(*CATEGORY_COLUMNS).alias("shelf"),
    )
    in_catalog = F.col("shelf").isNotNull()

    def count_mismatched_lines(is_match: Column) -> Column:
        return sum_or_zero(F.when(in_catalog & ~is_match, F.col("lines")))

    return (
        variants.join(catalog_entries, "product_id", "left")
        .groupBy("product_id", in_catalog.alias("listed"))
        .agg(
            F.sum("lines").alias("line_count"),
            count_mismatched_lines(
                F.col("product_name").eqNullSafe(F.col("listed_name"))
            ).alias("name_differs"),
            count_mismatched_lines(
                F.struct(*CATEGORY_COLUMNS).eqNullSafe(F.col("shelf"))
            ).alias("shelf_differs"),
        )
        .filter(
            ~F.col("listed")
            | (F.col("name_differs") > 0)
            | (F.col("shelf_differs") > 0)
        )
    )


def product_label_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's name and aisle, with numbered versions valid over batch ranges.

    Uses the product's most frequent label in each batch, so a few outlier lines do not create a new version.
    """
    label_counts = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "batch_id", "product_name", "aisle_id")
        .agg(F.count("*").alias("lines"))
    )
    top_labels = top_n_per_group(
        label_counts,
        ["product_id", "batch_id"],
        desc_with_tiebreakers("lines", "product_name", "aisle_id"),
        1,
    )

    # Each window partition has one row per batch, regardless of the product's line count.
    product_window = Window.partitionBy("product_id").orderBy("batch_id")
    label = F.struct("product_name", "aisle_id")
    changes = top_labels.withColumn(
        "changed", ~label.eqNullSafe(F.lag(label).over(product_window))
    ).filter("changed")
    return changes.select(
        "product_id",
        F.row_number().over(product_window).alias("version"),
        "product_name",
        "aisle_id",
        F.col("batch_id").alias("valid_from"),
        F.lead("batch_id").over(product_window).alias("valid_to"),
    )

"""Dataset splits in `eval_set`: a shopper's earlier orders are 'prior', and the latest is 'train' or 'test'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIOR, TRAIN, TEST = "prior", "train", "test"


def is_in_eval_sets(*eval_sets: str) -> Column:
    """Return whether an order is in one of `eval_sets` and has a non-null `order_id` and `user_id`."""
    return (
        F.col("eval_set").isin(*eval_sets)
        & F.col("order_id").isNotNull()
        & F.col("user_id").isNotNull()
    )

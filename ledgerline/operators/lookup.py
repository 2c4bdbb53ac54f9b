"""Dimension helpers: one row per key, the first by a row number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str],
                  values: Sequence[str] | None = None) -> DataFrame:
    """Keep, for each key, the values of the row that sorts first by ``order_by``.

    An aggregate with ``min_by`` rather than a window: the map side keeps one
    row per key and partition, so a key repeated a billion times costs no more
    than a key seen once.
    """
    orders = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = list(keys)
    values = [c for c in (values or df.columns) if c not in keys]
    order = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*values), order).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])

"""Fill down: carry the last non-null value down a file in row order.

An extract shows header cells once per block, so every later row must take the
value above it. A single window per file would put a whole file in one task,
and one file can hold a large share of all rows. The fill therefore runs in two
levels: first inside fixed-size blocks of row numbers, then each block receives
the last value of the blocks before it through a small per-block summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20


def fill_down(df: DataFrame, columns: Sequence[str], partition_by: str | Sequence[str],
              order_by: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Replace nulls in ``columns`` with the nearest non-null value above.

    Rows are ordered by ``order_by`` (an integer) within ``partition_by``;
    values never cross partitions and leading nulls stay null. Rows that tie on
    the order must be copies of each other for the result to be deterministic.
    """
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    cols = list(columns)
    blk = "_fill_block"
    blocked = df.withColumn(blk, F.floor(F.col(order_by) / F.lit(block_rows)))

    inside = (Window.partitionBy(*parts, blk).orderBy(order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocked.withColumns({c: F.last(c, ignorenulls=True).over(inside) for c in cols})

    # Last non-null value of each block: a tiny table (one row per block).
    tails = blocked.groupBy(*parts, blk).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c) for c in cols])
    before = (Window.partitionBy(*parts).orderBy(blk)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = tails.select(*parts, blk, *[
        F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols])

    filled = local.join(carry, on=[*parts, blk], how="left")
    return (filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in cols})
            .drop(blk, *[f"_carry_{c}" for c in cols]))

"""Count the intervals that cover each point, without bringing points and intervals together in pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.stage import materialize

# Positions of one block; a key with very many rows is spread over its blocks.
_BLOCK_BITS = 24


def count_covering(points: DataFrame, intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each distinct point (``keys``, ``at``) the sum of ``n`` of its key's intervals with ``start <= at < stop``.

    Positions are whole numbers; keys that are null never meet. An interval adds ``n`` where it starts and takes it away where
    it stops, so the answer is a running sum: first inside blocks of positions, then over the blocks' totals. The work grows with the number of
    rows, however many points and intervals share a key.
    """
    keys = list(keys)
    events = (intervals.select(*keys, F.col("start").alias("at"), F.col("n").alias("change"), F.lit(False).alias("asked"))
              .unionByName(intervals.select(*keys, F.col("stop").alias("at"), (-F.col("n")).alias("change"), F.lit(False).alias("asked")))
              .unionByName(points.select(*keys, "at", F.lit(0).cast("long").alias("change"), F.lit(True).alias("asked"))))
    events = events.na.drop(subset=keys).groupBy(*keys, "at").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    events = materialize(events.withColumn("block", F.shiftright("at", _BLOCK_BITS)), "interval-ends")
    inside = Window.partitionBy(*keys, "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (events.groupBy(*keys, "block").agg(F.sum("change").alias("change"))
              .select(*keys, "block", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("earlier")))
    running = events.select(*keys, "block", "at", "asked", F.sum("change").over(inside).alias("here")).where("asked")
    return running.join(blocks, [*keys, "block"]).select(*keys, "at", (F.col("here") + F.col("earlier")).alias("covering"))

"""Exact medians per group by counting, so that no group has to be sorted in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A value's place on a logarithmic scale, in two steps: cells of a thousandth of the value, each cut in 4096 parts.
_SCALE = 1000
_PARTS = 4096


def group_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The two middle values of each group, ``lower`` and ``upper``; they are the same in a group of odd size.

    ``value`` is a decimal column above 0, and neither it nor ``keys`` may be null. Values are counted in cells of a
    logarithmic scale, then in parts of the cells that hold the middle, then one by one. A window sees the counts of one
    group's cells, of one cell's parts or of one part's different values, never a group's rows.
    """
    keys = list(keys)
    place = F.ln(F.col(value).cast("double")) * _SCALE
    counted = (df.groupBy(*keys, value).agg(F.count("*").alias("_n"))
               .withColumn("_cell", F.floor(place)).withColumn("_part", F.floor((place - F.floor(place)) * _PARTS)))
    sizes = counted.groupBy(*keys).agg(F.sum("_n").alias("_all"))
    # Ranks count from 1; a group of n values has its middle at n/2 rounded up and n/2 + 1 rounded down.
    found = sizes.select(*keys, F.explode(F.array(F.expr("(_all + 1) DIV 2"), F.expr("_all DIV 2 + 1"))).alias("_rank")).withColumn("_left", F.col("_rank"))
    known = list(keys)
    for step in ("_cell", "_part", value):
        inside = Window.partitionBy(*known).orderBy(step).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        wanted = found.select(*known).distinct()
        sums = (counted.join(wanted, known, "left_semi").groupBy(*known, step).agg(F.sum("_n").alias("_n"))
                .withColumn("_upto", F.sum("_n").over(inside)))
        found = (found.join(sums, known).where("_left <= _upto AND _left > _upto - _n")
                 .withColumn("_left", F.expr("_left - (_upto - _n)")).drop("_n", "_upto"))
        known.append(step)
    return found.groupBy(*keys).agg(F.min(value).alias("lower"), F.max(value).alias("upper"))

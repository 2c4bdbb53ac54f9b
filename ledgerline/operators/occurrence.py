"""Occurrence numbers within a key, safe for keys that hold a large share of rows.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key to
one task. Here rows are range-partitioned on (key, order) instead, so a hot key
is split over many tasks by the sampled range bounds. Each task numbers the
rows of its sorted partition in one vectorised Arrow pass; a key that crosses
partition boundaries then receives the counts of its earlier pieces from a
boundary table. Only the first and last key run of each partition can cross a
boundary, so that table has at most two rows per partition and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.stage import materialize

_PID, _POS, _IDX = "_occ_part", "_occ_pos", "_occ_idx"


def _numbering(key_names: Sequence[str]):
    """Per sorted partition: position within the key run, and the row index."""
    def number(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        prev_key, prev_pos, seen = None, 0, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            starts = np.zeros(n, dtype=bool)
            loose = np.zeros(n, dtype=bool)
            for name in key_names:
                col = batch.column(name)
                loose |= col.is_null().to_numpy(zero_copy_only=False)
                if n > 1:
                    neq = pc.fill_null(pc.not_equal(col.slice(1), col.slice(0, n - 1)), True)
                    starts[1:] |= neq.to_numpy(zero_copy_only=False)
            # A row with a NULL key part never shares a key: it starts a run of its own.
            starts |= loose
            if n > 1:
                starts[1:] |= loose[:-1]
            first_key = tuple(batch.column(k)[0].as_py() for k in key_names)
            starts[0] = prev_key is None or first_key != prev_key or bool(loose[0]) or None in prev_key
            idx = np.arange(n, dtype=np.int64)
            start_idx = np.maximum.accumulate(np.where(starts, idx, -1))
            pos = np.where(start_idx >= 0, idx - start_idx + 1, idx + 1 + prev_pos)
            prev_key = tuple(batch.column(k)[n - 1].as_py() for k in key_names)
            prev_pos = int(pos[-1])
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(np.full(n, part, dtype=np.int32)),
                                       pa.array(pos), pa.array(idx + seen)],
                names=list(batch.schema.names) + [_PID, _POS, _IDX])
            seen += n

    return number


def number_occurrences(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       out: str = "occurrence", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, by ``order``.

    Rows with a NULL in any key column never share a key and get occurrence 1.
    ``order`` must be a total order up to rows that are copies of each other.
    """
    keys = list(keys)
    keyed = df
    sort = [F.col(k).asc() for k in keys] + list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keyed.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    schema = T.StructType(list(keyed.schema.fields) + [
        T.StructField(_PID, T.IntegerType(), False), T.StructField(_POS, T.LongType(), False),
        T.StructField(_IDX, T.LongType(), False)])
    # Both branches below must see the same range bounds, and Spark samples new ones for each
    # evaluation, so the numbered rows are written once.
    local = materialize(ranged.mapInArrow(_numbering(keys), schema), "occurrences")

    # One row per non-empty partition: first key, last key and the length of its last run.
    ends = local.groupBy(_PID).agg(
        F.min_by(F.struct(*keys), _IDX).alias("fk"),
        F.max_by(F.struct(F.struct(*keys).alias("k"), F.col(_POS).alias("n")), _IDX).alias("last"))
    # A key is contiguous in the range order, so the partitions ending in it are consecutive:
    # ``through`` counts its rows up to the end of each of them. The first run of a partition
    # continues the previous partition's last run when the keys agree. The second window has
    # no partitioning, but it sees one row per shuffle partition.
    through = F.sum("last.n").over(Window.partitionBy("last.k").orderBy(_PID)
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_part = Window.orderBy(_PID)
    offsets = (ends.withColumn("_through", through)
               .withColumn("_prev_key", F.lag("last.k").over(by_part))
               .withColumn("_prev_through", F.lag("_through").over(by_part))
               .where(F.col("_prev_key") == F.col("fk"))
               .select(F.col(_PID), *[F.col(f"fk.{k}").alias(k) for k in keys],
                       F.col("_prev_through").alias("_off")))
    numbered = (local.join(F.broadcast(offsets), [*keys, _PID], "left")
                .withColumn(out, (F.col(_POS) + F.coalesce(F.col("_off"), F.lit(0))).cast("int")))
    return numbered.select(*df.columns, out)


def number_occurrences_window(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                              out: str = "occurrence") -> DataFrame:
    """Plain-window form of ``number_occurrences``, for small inputs and for testing."""
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    w = Window.partitionBy(*[F.when(has_key, F.col(k)) for k in keys],
                           F.when(~has_key, F.monotonically_increasing_id())).orderBy(*order)
    return df.withColumn(out, F.when(has_key, F.row_number().over(w)).otherwise(1).cast("int"))

"""Invoice report loading as a stream: drop re-extracted copies, keep late lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.tables import SCHEMAS


def dedupe_invoice_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Append each distinct invoice row to ``sink_dir`` once, however late its file arrives.

    Two rows are copies when every column is equal, NULLs included. Copies share their
    load time, so each batch is compared with the stored rows of its own load times only,
    which Parquet finds by its statistics. No state is kept, no row is ever too late, and a
    batch that runs again after a failure adds nothing twice. Runs until the files
    present are processed.
    """
    schema = SCHEMAS["invoice_lines"]
    spark.createDataFrame([], schema).write.mode("append").parquet(sink_dir)

    def append(batch: DataFrame, _: int) -> None:
        rows = batch.distinct().alias("new")
        span = batch.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).first()
        loaded = F.col("loaded_at")
        stored = (batch.sparkSession.read.schema(schema).parquet(sink_dir)
                  .where(loaded.isNull() | loaded.between(F.lit(span["first"]), F.lit(span["last"]))).alias("old"))
        same = reduce(lambda a, b: a & b, (F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`")) for c in schema.names))
        rows.join(stored, same, "left_anti").write.mode("append").parquet(sink_dir)

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(source_dir).writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())

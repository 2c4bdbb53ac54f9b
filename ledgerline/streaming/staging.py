"""Declaration staging as extract files arrive.

A file is read whole within one micro-batch, and the fill-down never crosses
files, so each batch is filled and staged on its own. The in-period flag needs
the latest month over every row ever seen, so each batch also records its
per-month date bounds; the flag is applied when the staged rows are read.
Batches are written to folders named by batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.parse import day_first_date, plain_decimal
from ledgerline.functions.text import normalize_product
from ledgerline.operators.period import within
from ledgerline.plans.declared import audited, filled_declarations, map_origin
from ledgerline.tables import SCHEMAS

STAGED_COLUMNS = ["source_file", "row_no", "country", "entry_no", "entry_date", "end_user", "invoice_no",
                  "product", "origin", "qty", "line_amount"]


def _stage_batch(batch: DataFrame, origin_codes: DataFrame) -> DataFrame:
    filled = audited(filled_declarations(batch))
    mapped = map_origin(filled, origin_codes)
    return mapped.select(
        "source_file", "row_no", "country", "entry_no", F.col("entry_day").alias("entry_date"), "end_user",
        "invoice_no", normalize_product("product").alias("product"), "origin",
        plain_decimal("qty").alias("qty"), plain_decimal("line_amount").alias("line_amount"))


def _month_bounds(batch: DataFrame) -> DataFrame:
    days = batch.select(day_first_date("entry_date").alias("d")).where(F.col("d").isNotNull())
    return days.groupBy(F.trunc("d", "month").alias("month")).agg(
        F.min("d").alias("first_day"), F.max("d").alias("last_day"))


def stage_declaration_stream(spark: SparkSession, source_dir: str, origin_codes: DataFrame, out_dir: str,
                             checkpoint_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Stage every newly arrived extract file; runs until the files present are processed."""
    reader = spark.readStream.schema(SCHEMAS["declaration_rows"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (_stage_batch(batch, origin_codes).write.mode("overwrite").partitionBy("country")
         .parquet(f"{out_dir}/rows/batch={batch_id}"))
        _month_bounds(batch).write.mode("overwrite").parquet(f"{out_dir}/months/batch={batch_id}")

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_staged_declarations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staged rows with ``in_period`` from the latest month over all batches."""
    rows = spark.read.parquet(f"{out_dir}/rows").drop("batch")
    months = spark.read.parquet(f"{out_dir}/months").drop("batch")
    period = (months.groupBy("month").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
              .agg(F.max_by(F.struct("first_day", "last_day"), "month").alias("p"))
              .select("p.first_day", "p.last_day"))
    return rows.select(*STAGED_COLUMNS, within(F.col("entry_date"), period).alias("in_period"))

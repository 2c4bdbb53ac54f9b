"""Delivery coverage kept current as feed rows arrive.

Each feed is its own stream. Rows are cleaned and limited to the audit period
first, then exact repeats are dropped within the feed, so the de-duplication
state never holds more than one period of receipts. Coverage of a row depends
only on that row and the whole invoice and declaration tables, so it is a
stream-static join, appended once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.parse import iso_date
from ledgerline.functions.text import country_from_name, strip_float_suffix
from ledgerline.operators.stage import materialize
from ledgerline.plans.declared import declaration_period
from ledgerline.plans.deliveries import FEED_COLUMNS, SHIPPED_TERMS, coverage_lookups, coverage_of
from ledgerline.tables import SCHEMAS


def _feed(spark: SparkSession, folder: str, table: str, first_day, last_day) -> DataFrame:
    stream = spark.readStream.schema(SCHEMAS[table]).parquet(folder)
    if table == "delivery_daily":
        stream = stream.withColumn("country", country_from_name("country_name"))
    received = iso_date("received_at")
    kept = stream.select(*FEED_COLUMNS).where(
        received.between(F.lit(first_day), F.lit(last_day)) & F.col("incoterm").isin(*SHIPPED_TERMS))
    return (kept.dropDuplicates(FEED_COLUMNS)
            .withColumn("received_at", iso_date("received_at"))
            .withColumn("delivery_id", strip_float_suffix("delivery_id")))


def coverage_stream(spark: SparkSession, master_dir: str, daily_dir: str, invoice_lines: DataFrame,
                    declaration_rows: DataFrame, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append coverage rows for newly arrived feed rows; runs until the files present are processed.

    The invoices per delivery and declarations per invoice are worked out once per run and kept in the work folder, so a
    batch only looks them up.
    """
    bounds = declaration_period(declaration_rows).first()
    received = (_feed(spark, master_dir, "delivery_master", bounds.first_day, bounds.last_day)
                .unionByName(_feed(spark, daily_dir, "delivery_daily", bounds.first_day, bounds.last_day)))
    delivered, declared = coverage_lookups(invoice_lines, declaration_rows)
    rows = coverage_of(received, materialize(delivered, "delivered"), materialize(declared, "declared-invoices"))
    return (rows.writeStream.format("parquet").outputMode("append").option("path", sink_dir)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())

"""Published reports as one consistent set: data first, then a manifest that names it.

Every publication writes its data to folders of its own and never touches earlier ones.
Its manifest is a single file, written last, that says for each report, edition and country which
folder holds the current rows, how many there are and what schema they have. Readers start from the newest
manifest, so they see all of a publication or nothing of it, and can read an empty report, too.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.stage import path_exists

MANIFEST = "report string, edition string, country string, folder string, rows long, columns string, first_day date, last_day date, publication long"


def newest_manifest(spark: SparkSession, out_dir: str) -> list[Row]:
    """The entries of the newest publication: a row per report, edition and country; none before the first one."""
    if not path_exists(spark, f"{out_dir}/manifests"):
        return []
    every = spark.read.schema(MANIFEST).parquet(f"{out_dir}/manifests")
    return every.where(F.col("publication") == every.agg(F.max("publication").alias("p")).select("p").scalar()).collect()


def publish_set(spark: SparkSession, out_dir: str, reports: dict[tuple[str, str], DataFrame], countries: Sequence[str],
                first_day, last_day) -> None:
    """Publish ``reports``, named by report and edition, for ``countries``; other countries' reports stay as they are.

    Each DataFrame has a column ``country``. A country without rows is published as empty, and its earlier rows are no longer read.
    Where two editions are the same DataFrame, they share its files. Of two publishers at the same time one fails, without a
    trace in what readers see.
    """
    held = newest_manifest(spark, out_dir)
    number = 1 + max((entry.publication for entry in held), default=0)
    entries = [tuple(entry)[:-1] for entry in held if entry.country not in countries]
    written: dict[int, tuple[str, dict[str, int]]] = {}
    for (report, edition), df in reports.items():
        if id(df) not in written:
            folder = f"{out_dir}/data/{number:06d}-{uuid.uuid4().hex}/{report}-{edition}"
            df.where(F.col("country").isin(*countries)).write.partitionBy("country").parquet(folder)
            counts = spark.read.schema(df.schema).parquet(folder).groupBy("country").count().collect()
            written[id(df)] = folder, {row.country: row["count"] for row in counts}
        folder, rows = written[id(df)]
        entries += [(report, edition, country, folder, rows.get(country, 0), df.schema.json(), first_day, last_day) for country in countries]
    manifest = spark.createDataFrame(entries, T.StructType(T.StructType.fromDDL(MANIFEST).fields[:-1]))
    manifest.coalesce(1).write.parquet(f"{out_dir}/manifests/publication={number}")


def read_published(spark: SparkSession, out_dir: str, report: str, edition: str = "full") -> DataFrame:
    """The current rows of one report and edition, all countries; without rows, an empty table with the report's columns."""
    entries = [e for e in newest_manifest(spark, out_dir) if (e.report, e.edition) == (report, edition)]
    if not entries:
        raise LookupError(f"{out_dir} has no published report {report!r} in edition {edition!r}")
    schema = T.StructType.fromJson(json.loads(entries[-1].columns))
    out = spark.createDataFrame([], schema)
    for folder in sorted({e.folder for e in entries if e.rows}):
        paths = [f"{folder}/country={e.country}" for e in entries if e.folder == folder and e.rows]
        out = out.unionByName(spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names))
    return out

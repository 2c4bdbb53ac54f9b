"""The invoice report from a relational database, read in parallel ranges over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, partition_column: str, partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` whole, split into ``partitions`` ranges of ``partition_column``.

    The bounds come from one MIN/MAX query pushed to the database; every row is read
    (the bounds only shape the ranges). Credentials go in ``properties``, never in code.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
              .load().first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    return (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
            .option("partitionColumn", partition_column).option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"])).option("numPartitions", str(partitions)).load())

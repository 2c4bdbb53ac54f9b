"""Cut a long lineage by writing an intermediate table to the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import work_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any store that Spark can read."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


# The folders that ``materialize`` has written inside ``temporary_copies``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that are written inside this block when it ends, also after an error.

    For jobs whose result is stored elsewhere. A DataFrame that still reads intermediate tables must not leave the block.
    """
    folders: list[str] = []
    outer = _written.set(folders)
    try:
        yield
    finally:
        _written.reset(outer)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and read it back.

    Used where a plan would otherwise recompute an expensive input several
    times (a range partitioner samples its input before shuffling it), and so
    that a lost executor recovers from the written table instead of the whole
    lineage. Every call writes to a new folder, so concurrent runs never clash.
    The copy stays until the work folder is cleaned, except inside ``temporary_copies``.
    """
    spark = df.sparkSession
    folder = f"{work_dir(spark)}/ledgerline-stage/{label}-{uuid.uuid4().hex}"
    if (folders := _written.get()) is not None:
        folders.append(folder)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)

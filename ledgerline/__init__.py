"""ledgerline: reconcile customs import declarations against invoices on Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``), Column
expressions (``functions``), readers (``sources``), batch jobs that answer one
audit question each (``plans``) and their incremental, restartable variants
(``streaming``). Every job takes a SparkSession and the folder that holds the
input tables, and returns a lazy DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

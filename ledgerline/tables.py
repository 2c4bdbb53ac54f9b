"""Input tables: names, explicit schemas and the reader.

Text cells stay text on read: the extract and the invoice report carry
sentinels, thousands separators and padded numbers that are typed later by
``functions.parse`` so bad cells can be quarantined instead of lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(9, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DECLARATION_NUMBER_COLUMNS = (
    "statistical_value", "invoice_total", "qty", "fx_rate", "duty_amount", "vat_amount",
    "vat_pct", "line_amount", "logistics_charge", "unit_price", "vat_amount_usd", "fee",
    "duty_pct",
)

SCHEMAS: dict[str, T.StructType] = {
    "declaration_rows": _schema(
        ("source_file", S), ("row_no", L), ("country", S), ("entry_no", S), ("entry_date", S),
        ("end_user", S), ("invoice_no", S), ("line_item", I), ("product", S), ("description", S),
        ("origin", S), ("ship_ref", S), ("house_bill", S), ("incoterm", S), ("currency", S),
        ("hts", S), ("statistical_value", S), ("invoice_total", S), ("statistical_value_cu", S),
        ("qty", S), ("fx_rate", S), ("duty_amount", S), ("vat_amount", S), ("vat_pct", S),
        ("line_amount", S), ("logistics_charge", S), ("unit_price", S), ("vat_amount_usd", S),
        ("fee", S), ("duty_pct", S)),
    "invoice_lines": _schema(
        ("invoice_no", S), ("line_no", I), ("ship_to_country", S), ("invoice_date", S),
        ("product_no", S), ("delivery_id", S), ("origin", S), ("incoterm", S), ("currency", S),
        ("hts", S), ("line_qty", S), ("unit_price", MONEY), ("line_amount", MONEY),
        ("invoice_total", MONEY), ("loaded_at", T.TimestampNTZType())),
    "origin_codes": _schema(("declared_origin", S), ("invoice_origin", S), ("row_no", L)),
    "lookup_exports": _schema(
        ("export_id", L), ("country", S), ("batch_no", I), ("exported_at", T.TimestampNTZType()),
        ("html", S)),
    "tariff_rates": _schema(
        ("country", S), ("hts", S), ("duty_rate", RATE), ("vat_rate", RATE), ("row_no", L)),
    "special_rates": _schema(
        ("country", S), ("hts", S), ("ship_ref", S), ("duty_rate", RATE), ("vat_rate", RATE),
        ("row_no", L)),
    "delivery_master": _schema(
        ("country", S), ("house_bill", S), ("delivery_id", S), ("received_at", S),
        ("incoterm", S), ("carrier", S), ("pieces", I)),
    "delivery_daily": _schema(
        ("country_name", S), ("house_bill", S), ("delivery_id", S), ("received_at", S),
        ("incoterm", S), ("carrier", S), ("pieces", I)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (Parquet, column-pruned)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).invoice_lines`` is a DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


class StagedTables(Tables):
    """Input tables of which the extract and the invoice report were staged for an audit.

    ``declaration_rows`` and ``invoice_lines`` are the staged rows of the audited countries, with header cells filled
    down and entry dates typed. ``declarations_period`` and ``invoices_period`` hold those of the audit period alone.
    """

    def __init__(self, source: Tables, staged: dict[str, DataFrame]):
        super().__init__(source.spark, source.tables_dir)
        self.staged = staged

    def __getattr__(self, name: str) -> DataFrame:
        name = {"declaration_rows": "declarations_all", "invoice_lines": "invoices_all"}.get(name, name)
        return self.staged[name] if name in self.staged else super().__getattr__(name)

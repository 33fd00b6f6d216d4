"""Delimited-text readers with explicit schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.sources.tables import RETAIL_SCHEMA


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A tab-separated extract with a header line, read with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("sep", "\t").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """A comma-separated table with a header line, read with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("sep", sep).csv(path)


# Raw header of the invoice export, in file order, and the typed names it maps to.
INVOICE_HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
                  "Customer ID", "Country"]
INVOICE_NAMES = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                 "customer_id", "country"]


def read_locale_csv(spark: SparkSession, path: str, sep: str = ";", encoding: str = "ISO-8859-1",
                    decimal: str = ",", date_format: str = "dd.MM.yyyy HH:mm",
                    header: list[str] | None = None,
                    target: T.StructType = RETAIL_SCHEMA, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read a locale-specific invoice export into the typed invoice table.

    The file is text in ``encoding`` with ``sep`` between fields, a header line
    of raw names, numbers with a ``decimal`` comma and dates in ``date_format``.
    Every field is read as text first and then parsed with ``try_*`` casts, so
    a bad line never fails the job.  Large files are read by several tasks, unless
    ``multi_line`` allows line breaks inside quoted fields.  Returns ``(rows, rejects)``: lines whose
    quantity, price, date or customer id fail to parse go to ``rejects`` with
    their raw text and a reason instead of the typed table.
    """
    header = header or INVOICE_HEADER
    raw_schema = T.StructType([T.StructField(f"_raw{i}", T.StringType()) for i in range(len(header))])
    raw = (spark.read.schema(raw_schema)
           .option("header", True).option("sep", sep).option("encoding", encoding)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", multi_line).option("mode", "PERMISSIVE")
           .csv(path))
    names = dict(zip(INVOICE_NAMES, raw_schema.fieldNames()))

    def raw_col(name):
        return F.col(names[name])

    def number(name):
        return F.regexp_replace(F.trim(raw_col(name)), F.lit(f"\\{decimal}"), F.lit("."))

    typed = {
        "invoice": raw_col("invoice"),
        "stock_code": raw_col("stock_code"),
        "description": raw_col("description"),
        "quantity": F.expr(f"try_cast(trim({names['quantity']}) AS BIGINT)"),
        "invoice_date": F.try_to_timestamp(F.trim(raw_col("invoice_date")), F.lit(date_format)),
        "price": number("price").try_cast(target["price"].dataType),
        "customer_id": F.expr(f"try_cast(trim({names['customer_id']}) AS BIGINT)"),
        "country": raw_col("country"),
    }
    parsed = raw.select("*", *[typed[n].alias(n) for n in INVOICE_NAMES])

    def failed(name):
        return raw_col(name).isNotNull() & (F.trim(raw_col(name)) != "") & F.col(name).isNull()

    reason = F.concat_ws(",", *[F.when(failed(n), F.lit(n)) for n in
                                ("quantity", "price", "invoice_date", "customer_id")])
    parsed = parsed.withColumn("_reason", reason)
    rows = parsed.where(F.col("_reason") == "").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    rejects = parsed.where(F.col("_reason") != "").select(
        F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in raw_schema.fieldNames()]).alias("line"),
        F.col("_reason").alias("reason"))
    return rows, rejects

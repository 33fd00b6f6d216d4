"""Declared schemas of the input tables and schema-checked Parquet readers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.times import utc_literal


FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

RETAIL_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampType()),
    T.StructField("price", T.DecimalType(18, 4)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

GAME_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("sum_gamerounds", T.LongType()),
    T.StructField("retention_1", T.BooleanType()),
    T.StructField("retention_7", T.BooleanType()),
])

REVENUE_SCHEMA = T.StructType([
    T.StructField("USER_ID", T.LongType()),
    T.StructField("VARIANT_NAME", T.StringType()),
    T.StructField("REVENUE", T.DoubleType()),
])

TRIAL_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("outcome", T.IntegerType()),
    T.StructField("rounds", T.LongType()),
])

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "retail_lines": RETAIL_SCHEMA,
    "game_players": GAME_SCHEMA,
    "revenue_rows": REVENUE_SCHEMA,
    "card_trials": TRIAL_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table's columns differ in name or type from the declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-file-per-table Parquet data."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match in order (nullability aside)."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"columns {got} do not match the declared {want}")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               check: bool = True, every_file: bool = False) -> DataFrame:
    """Read a Parquet table with its declared schema.

    One file's footer is compared with ``schema`` first (a metadata read only), or
    with ``every_file`` the footer of each; a mismatch is rejected rather than
    silently coerced.
    """
    if schema is None:
        return spark.read.parquet(path)
    if check:
        found = spark.read.parquet(path)
        check_schema(found.schema, schema)
        files = found.inputFiles() if every_file else []
        if len(files) > 1:
            reader = spark.read.option("basePath", path)
            with ThreadPoolExecutor(16) as pool:
                for columns in pool.map(lambda file: reader.parquet(unquote(file)).schema, files):
                    check_schema(columns, schema)
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from a data folder with its declared schema."""
    return read_table(spark, table_path(root, name), SCHEMAS[name])


def read_event_range(spark: SparkSession, path: str, start, end,
                     schema: T.StructType = FEED_SCHEMA, time_col: str = "time") -> DataFrame:
    """Rows of an event log with ``start <= time < end``, all columns unchanged.

    The range predicate reaches the Parquet scan as pushed filters, so row
    groups outside the range are skipped.  Rows with NULL time never match.
    """
    df = read_table(spark, path, schema, every_file=True)
    t = F.col(time_col)
    return df.where((t >= utc_literal(start)) & (t < utc_literal(end)))

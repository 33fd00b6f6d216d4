"""Incremental loads: tables that grow by the log files that no earlier run has read."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.operators.user_days import USER_DAY_SCHEMA, merged_user_days, user_days
from pulseboard.sources.sinks import overwrite_partition
from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

_FILES = T.StructType([T.StructField("service", T.StringType()), T.StructField("file", T.StringType()),
                       T.StructField("load", T.LongType())])


def _recorded_files(spark: SparkSession, location: str) -> DataFrame:
    try:
        return spark.read.schema(_FILES).parquet(f"{location}/files")
    except Exception as err:  # the first run
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], _FILES)


def user_day_load(spark: SparkSession, feed_path: str, message_path: str, location: str) -> DataFrame:
    """Add the rows of log files not read before to the table of user days at ``location``; returns the whole table.

    The new files are reduced to user days and appended as one numbered load, whatever days their rows
    have, so late rows correct days stored earlier.  The load counts once its list of files is written;
    one that was cut off before is replaced by the next run.  Reading adds up the loads of a day.  The
    table is the same however rows are divided among files and runs.  One run at a time.
    """
    location = location.rstrip("/")
    recorded = _recorded_files(spark, location)
    known = {(r["service"], r["file"]) for r in recorded.select("service", "file").collect()}
    last = recorded.agg(F.max("load")).first()[0]
    new, parts = [], None
    for service, path, schema in (("feed", feed_path, FEED_SCHEMA), ("messages", message_path, MESSAGE_SCHEMA)):
        files = [f for f in map(unquote, spark.read.schema(schema).parquet(path).inputFiles()) if (service, f) not in known]
        if files:
            new += [(service, f) for f in files]
            part = user_days(spark.read.schema(schema).parquet(*files), service)
            parts = part if parts is None else parts.unionByName(part)
    if new:
        last = 0 if last is None else last + 1
        # Ranges of days give a day few files, and a day of many users several.
        (parts.repartitionByRange("day", "user_id").write.mode("overwrite").partitionBy("day")
         .parquet(f"{location}/days/load={last}"))
        overwrite_partition(spark.createDataFrame(new, "service string, file string"), f"{location}/files", "load", last)
    if last is None:
        return spark.createDataFrame([], USER_DAY_SCHEMA)
    return read_user_days(spark, location, last)


def read_user_days(spark: SparkSession, location: str, last: int) -> DataFrame:
    """The table of user days with all loads up to number ``last``."""
    schema = T.StructType([*USER_DAY_SCHEMA.fields, T.StructField("load", T.LongType())])
    stored = spark.read.schema(schema).parquet(f"{location}/days").where(F.col("load") <= last)
    return merged_user_days(stored).select(*USER_DAY_SCHEMA.fieldNames())

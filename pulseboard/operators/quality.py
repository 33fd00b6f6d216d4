"""Data-quality reports over invoice lines and event logs.

Exact repeats are counted by grouping on all columns once (map-side
combined); out-of-order arrival is measured against the running maximum time
in file order, computed per block of rows plus a prefix over block maxima, so
no single task scans a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1 << 20


def invoice_line_profile(lines: DataFrame) -> DataFrame:
    """Per calendar month: lines, cancellations, adjustments, negative quantities, non-positive
    prices, guest lines, repeated lines and blank descriptions."""
    cols = lines.columns
    distinct = lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    m = F.col("_m")
    desc_blank = F.col("description").isNull() | (F.trim("description") == "")
    return (distinct.groupBy(F.trunc(F.to_date("invoice_date"), "month").alias("month"))
            .agg(F.sum(m).alias("lines"),
                 F.sum(F.when(F.col("invoice").startswith("C"), m).otherwise(0)).alias("cancellations"),
                 F.sum(F.when(F.col("invoice").startswith("A"), m).otherwise(0)).alias("adjustments"),
                 F.sum(F.when(F.col("quantity") < 0, m).otherwise(0)).alias("negative_qty"),
                 F.sum(F.when(F.col("price") <= 0, m).otherwise(0)).alias("non_positive_price"),
                 F.sum(F.when(F.col("customer_id").isNull(), m).otherwise(0)).alias("guest_lines"),
                 F.sum(m - 1).alias("repeated_lines"),
                 F.sum(F.when(desc_blank, m).otherwise(0)).alias("blank_description"))
            .select("month", *[F.col(c).cast("long").alias(c) for c in (
                "lines", "cancellations", "adjustments", "negative_qty", "non_positive_price",
                "guest_lines", "repeated_lines", "blank_description")]))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (position in the file) from the Parquet scan's metadata."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def arrival_lateness(df: DataFrame, time: str = "time", file_col: str = "_file", row_col: str = "_row",
                     block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``late``: the row's time is earlier than some row stored before it in the same file.

    The running maximum is split into fixed row blocks: a window inside each
    block plus the maximum of all earlier blocks from a small per-block table.
    """
    b = (F.col(row_col) / F.lit(block)).cast("long")
    df = df.withColumn("_blk", b)
    blk = df.groupBy(file_col, "_blk").agg(F.max(time).alias("_bmax"))
    prior = blk.select(file_col, "_blk", F.max("_bmax").over(
        Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_pmax"))
    w = Window.partitionBy(file_col, "_blk").orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumn("_imax", F.max(time).over(w))
    out = inside.join(prior, [file_col, "_blk"], "left")
    before = F.greatest(F.col("_imax"), F.col("_pmax"))
    return out.withColumn("late", F.coalesce(F.col(time) < before, F.lit(False))).drop("_blk", "_imax", "_pmax")


def event_log_quality(logs: dict[str, DataFrame], attributes: Sequence[str] = ("gender", "age", "os", "city"),
                      time: str = "time", zero_unknown: Sequence[str] = ("age",)) -> DataFrame:
    """Validation report per (log, day): rows, exact repeats, rows with missing or unknown values,
    and rows stored after a later event (out of time order).

    Each DataFrame must carry ``_file`` and ``_row`` (see :func:`with_file_position`).
    Unknown means 0 in a ``zero_unknown`` column (age; gender 0 is a real value) or a text
    attribute that is blank after trimming.
    """
    parts = []
    for name, df in logs.items():
        data_cols = [c for c in df.columns if c not in ("_file", "_row")]
        missing = None
        unknown = None
        for c in attributes:
            if c not in data_cols:
                continue
            miss = F.col(c).isNull()
            missing = miss if missing is None else (missing | miss)
            dtype = dict(df.dtypes)[c]
            if dtype == "string":
                unk = F.trim(F.col(c)) == ""
            elif c in zero_unknown:
                unk = F.col(c) == 0
            else:
                continue
            unknown = unk if unknown is None else (unknown | unk)
        day = F.to_date(time).alias("day")
        # Exact repeats need whole rows; arrival order needs only (file, position, time), so the
        # window over file order shuffles three columns and its count is merged per day.
        grouped = df.select(day, *data_cols, F.coalesce(missing, F.lit(False)).alias("_miss"),
                            F.coalesce(unknown, F.lit(False)).alias("_unk")).groupBy("day", *data_cols).agg(
            F.count(F.lit(1)).alias("_m"), F.max("_miss").alias("_miss"), F.max("_unk").alias("_unk"))
        content = grouped.groupBy("day").agg(
            F.sum("_m").alias("rows"), F.sum(F.col("_m") - 1).alias("exact_repeats"),
            F.sum(F.when(F.col("_miss"), F.col("_m")).otherwise(0)).alias("missing_rows"),
            F.sum(F.when(F.col("_unk"), F.col("_m")).otherwise(0)).alias("unknown_rows"),
            F.lit(0).cast("long").alias("out_of_order_rows"))
        late = (arrival_lateness(df.select("_file", "_row", time), time).groupBy(day)
                .agg(*[F.lit(0).cast("long").alias(c) for c in ("rows", "exact_repeats", "missing_rows",
                                                                "unknown_rows")],
                     F.count_if("late").alias("out_of_order_rows")))
        parts.append(content.unionByName(late).groupBy("day")
                     .agg(*[F.sum(c).alias(c) for c in ("rows", "exact_repeats", "missing_rows", "unknown_rows",
                                                        "out_of_order_rows")])
                     .select(F.lit(name).alias("log"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("log", "day", *[F.col(c).cast("long").alias(c) for c in (
        "rows", "exact_repeats", "missing_rows", "unknown_rows", "out_of_order_rows")])


# Reference SQL (DuckDB).
INVOICE_LINE_PROFILE_SQL = """
WITH d AS (SELECT *, count(*) AS m FROM retail_lines GROUP BY ALL)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(sum(m) AS BIGINT) AS lines,
  CAST(sum(CASE WHEN starts_with(invoice, 'C') THEN m ELSE 0 END) AS BIGINT) AS cancellations,
  CAST(sum(CASE WHEN starts_with(invoice, 'A') THEN m ELSE 0 END) AS BIGINT) AS adjustments,
  CAST(sum(CASE WHEN quantity < 0 THEN m ELSE 0 END) AS BIGINT) AS negative_qty,
  CAST(sum(CASE WHEN price <= 0 THEN m ELSE 0 END) AS BIGINT) AS non_positive_price,
  CAST(sum(CASE WHEN customer_id IS NULL THEN m ELSE 0 END) AS BIGINT) AS guest_lines,
  CAST(sum(m - 1) AS BIGINT) AS repeated_lines,
  CAST(sum(CASE WHEN description IS NULL OR trim(description) = '' THEN m ELSE 0 END) AS BIGINT) AS blank_description
FROM d GROUP BY 1
"""

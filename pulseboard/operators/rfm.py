"""Recency / frequency / monetary customer segmentation over invoice lines.

Features are one aggregation keyed by customer; the anchor date is a one-row
global aggregate attached with a broadcast cross join, so no step funnels the
lines through a single task.  Money stays decimal end to end, so threshold
tests never depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.times import utc_literal
from pulseboard.operators.common import as_timestamp

# Score thresholds: recency in whole days, frequency in distinct invoices, monetary in currency.
RECENCY_DAYS = (30, 120)        # <= 30 scores 3, 31..119 scores 2, >= 120 scores 1
FREQUENCY_INVOICES = (5, 11)    # >= 11 scores 3, 5..10 scores 2, <= 4 scores 1
MONETARY_AMOUNT = (500, 3000)   # >= 3000 scores 3, above 500 scores 2, <= 500 scores 1

# Behaviour bands of the exploration, which may overlap.
BANDS = [
    ("inactive_210d", "recency_days >= 210"),
    ("one_purchase", "frequency = 1"),
    ("frequent_30", "frequency >= 30"),
    ("big_spender", "monetary >= 40000"),
]

# Lifecycle groups by code pattern, first match wins; 'x' stands for any digit.
LIFECYCLE = [
    ("11_", "churned"),
    ("12_", "lapsing"),
    ("133", "lost_best"),
    ("21_", "at_risk"),
    ("22_", "at_risk"),
    ("23_", "at_risk"),
    ("31_", "new"),
    ("32_", "loyal"),
    ("332", "loyal"),
    ("333", "best"),
]


def clean_transactions(lines: DataFrame, start, end) -> DataFrame:
    """Sale lines of ``[start, end)`` with a customer, positive price and quantity, plus the amount."""
    s, e = utc_literal(start), utc_literal(end)
    kept = lines.where((F.col("invoice_date") >= s) & (F.col("invoice_date") < e)
                       & F.col("customer_id").isNotNull()
                       & (F.col("price") > 0) & (F.col("quantity") > 0))
    amount = (F.col("price") * F.col("quantity").cast("decimal(20,0)")).cast("decimal(38,4)")
    return kept.withColumn("amount", amount)


def rfm_features(clean: DataFrame) -> DataFrame:
    """Per customer: monetary, last purchase, distinct invoices and whole days to the anchor.

    The anchor is the latest kept purchase of any customer plus one day, so
    recency is at least 1.
    """
    anchor = clean.agg((F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).alias("_anchor"))
    per = clean.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(38,4)").alias("monetary"),
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice").alias("frequency"))
    micros_per_day = 86_400_000_000
    elapsed = F.unix_micros("_anchor") - F.unix_micros("last_purchase")
    return (per.crossJoin(F.broadcast(anchor))
            .select("customer_id", "monetary", "last_purchase",
                    F.col("frequency").cast("long").alias("frequency"),
                    F.floor(elapsed / F.lit(micros_per_day)).cast("int").alias("recency_days")))


def rfm_scores(features: DataFrame) -> DataFrame:
    """Scores 1..3 for recency, frequency and monetary value, and their three-digit code."""
    r, f, m = F.col("recency_days"), F.col("frequency"), F.col("monetary")
    r_score = F.when(r <= RECENCY_DAYS[0], 3).when(r < RECENCY_DAYS[1], 2).otherwise(1)
    f_score = F.when(f >= FREQUENCY_INVOICES[1], 3).when(f >= FREQUENCY_INVOICES[0], 2).otherwise(1)
    m_score = F.when(m >= MONETARY_AMOUNT[1], 3).when(m > MONETARY_AMOUNT[0], 2).otherwise(1)
    scored = features.select("customer_id", r_score.alias("r_score"), f_score.alias("f_score"),
                             m_score.alias("m_score"))
    return scored.withColumn("rfm_code", F.concat(*[F.col(c).cast("string")
                                                    for c in ("r_score", "f_score", "m_score")]))


def lifecycle_group(code: F.Column) -> F.Column:
    """The lifecycle group of an RFM code; codes of no group are 'other'."""
    expr = None
    for pattern, group in LIFECYCLE:
        cond = code.like(pattern)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit("other"))


def segment_migration(first: DataFrame, second: DataFrame) -> DataFrame:
    """Customers and their spending by lifecycle group in two periods, from each period's ``rfm_features``.

    A customer without a purchase in a period is 'absent' there and spends 0.
    """
    def groups(features: DataFrame, end: str) -> DataFrame:
        lifecycle = rfm_lifecycle(rfm_scores(features)).select("customer_id", F.col("lifecycle").alias(f"{end}_group"))
        return features.select("customer_id", F.col("monetary").alias(f"revenue_{end}")).join(lifecycle, "customer_id")

    both = groups(first, "from").join(groups(second, "to"), "customer_id", "full")
    absent = [F.coalesce(F.col(c), F.lit("absent")).alias(c) for c in ("from_group", "to_group")]
    return both.groupBy(*absent).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(c) for c in ("revenue_from", "revenue_to")])


def rfm_lifecycle(scores: DataFrame) -> DataFrame:
    """Each customer's code, lifecycle group and low-spend flag."""
    return scores.select("customer_id", "rfm_code", lifecycle_group(F.col("rfm_code")).alias("lifecycle"),
                         (F.col("m_score") == 1).alias("low_spend"))


def rfm_segment_sizes(scores: DataFrame) -> DataFrame:
    """Customers per code and their share of all scored customers."""
    total = scores.agg(F.count(F.lit(1)).alias("_all"))
    return (scores.groupBy("rfm_code").agg(F.count(F.lit(1)).alias("customers"))
            .crossJoin(F.broadcast(total))
            .select("rfm_code", F.col("customers").cast("long").alias("customers"),
                    (F.lit(100.0) * F.col("customers") / F.col("_all")).alias("share_pct")))


def rfm_band_profile(features: DataFrame) -> DataFrame:
    """Customers, purchases and revenue in each behaviour band, one pass of conditional sums."""
    aggs = [F.count(F.lit(1)).alias("_all")]
    for name, cond in BANDS:
        c = F.expr(cond)
        aggs += [F.count_if(c).alias(f"{name}__customers"),
                 F.sum(F.when(c, F.col("frequency"))).alias(f"{name}__purchases"),
                 F.sum(F.when(c, F.col("monetary"))).alias(f"{name}__revenue")]
    wide = features.agg(*aggs)
    parts = [wide.select(F.lit(name).alias("band"),
                         F.col(f"{name}__customers").cast("long").alias("customers"),
                         F.coalesce(F.col(f"{name}__purchases"), F.lit(0)).cast("long").alias("purchases"),
                         F.coalesce(F.col(f"{name}__revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
                         F.try_divide(F.lit(100.0) * F.col(f"{name}__customers"), F.col("_all")).alias("share_pct"))
             for name, _ in BANDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rfm_segments(lines: DataFrame, start, end) -> DataFrame:
    """Features, scores, code and lifecycle group per customer for one period."""
    feats = rfm_features(clean_transactions(lines, start, end))
    scores = rfm_scores(feats)
    return (feats.join(scores, "customer_id")
            .select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                    "m_score", "rfm_code", lifecycle_group(F.col("rfm_code")).alias("lifecycle")))


# Reference SQL (DuckDB); {start} and {end} are timestamps.
CLEAN_TRANSACTIONS_SQL = """
SELECT *, CAST(price * quantity AS DECIMAL(38,4)) AS amount FROM retail_lines
WHERE invoice_date >= TIMESTAMPTZ '{start}+00' AND invoice_date < TIMESTAMPTZ '{end}+00'
  AND customer_id IS NOT NULL AND price > 0 AND quantity > 0
"""

RFM_FEATURES_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
a AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS anchor FROM c)
SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,4)) AS monetary, max(invoice_date) AS last_purchase,
       CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
       CAST(floor((epoch_us(any_value(a.anchor)) - epoch_us(max(invoice_date))) / 86400000000) AS INTEGER) AS recency_days
FROM c, a GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
WITH f AS ({RFM_FEATURES_SQL}),
s AS (SELECT customer_id,
  CASE WHEN recency_days <= 30 THEN 3 WHEN recency_days < 120 THEN 2 ELSE 1 END AS r_score,
  CASE WHEN frequency >= 11 THEN 3 WHEN frequency >= 5 THEN 2 ELSE 1 END AS f_score,
  CASE WHEN monetary >= 3000 THEN 3 WHEN monetary > 500 THEN 2 ELSE 1 END AS m_score FROM f)
SELECT customer_id, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s
"""

RFM_LIFECYCLE_CASE_SQL = """CASE
    WHEN rfm_code LIKE '11_' THEN 'churned' WHEN rfm_code LIKE '12_' THEN 'lapsing'
    WHEN rfm_code = '133' THEN 'lost_best'
    WHEN rfm_code LIKE '21_' OR rfm_code LIKE '22_' OR rfm_code LIKE '23_' THEN 'at_risk'
    WHEN rfm_code LIKE '31_' THEN 'new' WHEN rfm_code LIKE '32_' OR rfm_code = '332' THEN 'loyal'
    WHEN rfm_code = '333' THEN 'best' ELSE 'other' END"""

RFM_LIFECYCLE_SQL = f"""
WITH s AS ({RFM_SCORES_SQL})
SELECT customer_id, rfm_code, {RFM_LIFECYCLE_CASE_SQL} AS lifecycle, m_score = 1 AS low_spend FROM s
"""

RFM_SEGMENT_SIZES_SQL = f"""
WITH s AS ({RFM_SCORES_SQL})
SELECT rfm_code, CAST(count(*) AS BIGINT) AS customers,
       100.0 * count(*) / (SELECT count(*) FROM s) AS share_pct
FROM s GROUP BY rfm_code
"""

RFM_BAND_PROFILE_SQL = f"""
WITH f AS ({RFM_FEATURES_SQL}),
b AS (
  SELECT 'inactive_210d' AS band, recency_days >= 210 AS hit, * FROM f
  UNION ALL SELECT 'one_purchase', frequency = 1, * FROM f
  UNION ALL SELECT 'frequent_30', frequency >= 30, * FROM f
  UNION ALL SELECT 'big_spender', monetary >= 40000, * FROM f)
SELECT band, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS customers,
       CAST(coalesce(sum(frequency) FILTER (WHERE hit), 0) AS BIGINT) AS purchases,
       CAST(coalesce(sum(monetary) FILTER (WHERE hit), 0) AS DECIMAL(38,4)) AS revenue,
       100.0 * count(*) FILTER (WHERE hit) / nullif(count(*), 0) AS share_pct
FROM b GROUP BY band
"""

RFM_SEGMENTATION_RUN_SQL = f"""
WITH f AS ({RFM_FEATURES_SQL}), s AS ({RFM_SCORES_SQL})
SELECT f.customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_code,
       {RFM_LIFECYCLE_CASE_SQL} AS lifecycle
FROM f JOIN s USING (customer_id)
"""

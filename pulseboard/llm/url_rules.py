"""Allow and block rules for web addresses, matched by a sorted sweep.

A rule is a host and a path prefix.  It fits its host and all subdomains when the
address's path starts with the rule's path; the longest fitting rule decides.

With its labels reversed (``com.example.www.``), a host lies inside the key
interval of every rule host above it, and such intervals nest.  Addresses and
interval ends are sorted together; at each point of the order the rules open
there are known, so an address needs no join with the rules, only the last
interval end before it.  Everything is SQL expressions and one window per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rules_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (action, host, path) tuples, as a DataFrame with these columns."""
    return spark.createDataFrame(list(rules), "action string, host string, path string")


def _interval_ends(rules: DataFrame) -> DataFrame:
    """Both ends of each rule host's key interval, with all rules that are open from there on.

    The rule hosts above a host are found by joining on its leading labels, within the rules only.
    """
    by_host = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
               .select(_host_key(F.translate("host", UPPER, LOWER)).alias("host_key"),
                       F.struct(F.length(F.concat("host", "path")).alias("size"), "path",
                                F.concat("host", "path").alias("rule"), "action").alias("entry"))
               .groupBy("host_key").agg(F.collect_set("entry").alias("entries")))
    labels = F.split(F.expr("substring(host_key, 1, length(host_key) - 1)"), r"\.")
    above = by_host.select("host_key", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("above"))
    opened = above.join(by_host.select(F.col("host_key").alias("above"), "entries"), "above")
    stack = F.flatten(F.collect_list("entries"))
    others = F.flatten(F.collect_list(F.when(F.col("above") != F.col("host_key"), F.col("entries"))))
    both = opened.groupBy("host_key").agg(stack.alias("at_start"), others.alias("at_end"))
    # "/" follows "." in byte order: it closes the interval of all keys that begin with the host's.
    return both.select(F.explode(F.array(
        F.struct(F.col("host_key").alias("key"), F.col("at_start").alias("open")),
        F.struct(F.expr("concat(substring(host_key, 1, length(host_key) - 1), '/')").alias("key"),
                 F.col("at_end").alias("open")))).alias("end")).select("end.*")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: Sequence[str] = ("page_id",),
               default: str = ALLOW, slices: int | None = None) -> DataFrame:
    """The ``keep`` columns of every row with its host, path, deciding rule and verdict.

    ``rules`` has the columns action, host and path.  Rows are dealt into ``slices`` by a hash of
    the address and the kept columns, so no host gathers in one task; each slice gets its own copy
    of the interval ends.  A null address, or one without ``://``, has an empty host and path, fits
    no rule and gets ``default``, as does any address without a fitting rule.  Repeated rows are
    each judged.  Rules of equal length are decided by their text, then block before allow.
    """
    slices = slices or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pages.select(F.struct(*keep).alias("kept"), F.col(url).alias("url"))
    rows = rows.select(F.pmod(F.xxhash64("kept", "url"), F.lit(slices)).cast("int").alias("slice"), "kept",
                       host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("key", _host_key(F.col("host")))
    ends = _interval_ends(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    sweep = (Window.partitionBy("slice").orderBy("key", F.col("open").isNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = (rows.unionByName(ends, allowMissingColumns=True)
             .withColumn("open", F.last("open", ignorenulls=True).over(sweep))
             .where(F.col("kept").isNotNull()))
    fitting = F.filter("open", lambda r: F.col("path").startswith(r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["size"], r["rule"], r["action"])))
    return (swept.withColumn("best", best)
            .select("kept.*", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))

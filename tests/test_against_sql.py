"""Every standard run that SQL can state is compared with its reference SQL in DuckDB."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from pulseboard.plans import standard
from pulseboard.plans.reference import standard_sql

TABLES = ["feed_actions", "message_actions", "retail_lines", "game_players", "revenue_rows", "card_trials"]
SQL = standard_sql()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_equals_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(standard, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    cur = con.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)
    assert df.columns == cols
    assert got == want

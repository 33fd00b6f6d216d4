"""Event-log validation on a small file written in a known row order."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pulseboard.operators import quality


def test_event_log_quality_counts_repeats_gaps_and_late_rows(spark, scratch):
    t = lambda h, m: dt.datetime(2024, 4, 20, h, m)
    # user, time, gender, age, os, city in storage order; gender 0 is a real value (female).
    rows = [(1, t(10, 0), 0, 25, "iOS", "Moscow"),
            (2, t(10, 5), 1, 0, "iOS", "Moscow"),       # age 0: unknown
            (2, t(10, 5), 1, 0, "iOS", "Moscow"),       # exact repeat of the row before
            (3, t(9, 0), 0, 30, "Android", None),       # stored after 10:05: late; city missing
            (4, t(11, 0), None, 40, "Android", "  "),   # gender missing; blank city: unknown
            (5, dt.datetime(2024, 4, 21, 0, 1), 0, 22, "iOS", "Kazan")]
    cols = list(zip(*rows))
    table = pa.table({"user_id": pa.array(cols[0], pa.int64()), "time": pa.array(cols[1], pa.timestamp("us")),
                      "gender": pa.array(cols[2], pa.int32()), "age": pa.array(cols[3], pa.int32()),
                      "os": pa.array(cols[4]), "city": pa.array(cols[5])})
    path = os.path.join(scratch, "log.parquet")
    pq.write_table(table, path)
    log = quality.with_file_position(spark.read.parquet(path))
    got = {r.day.isoformat(): r for r in quality.event_log_quality({"log": log}).collect()}
    d20, d21 = got["2024-04-20"], got["2024-04-21"]
    assert (d20.rows, d20.exact_repeats, d20.missing_rows, d20.unknown_rows, d20.out_of_order_rows) == (5, 1, 2, 3, 1)
    assert (d21.rows, d21.exact_repeats, d21.missing_rows, d21.unknown_rows, d21.out_of_order_rows) == (1, 0, 0, 0, 0)

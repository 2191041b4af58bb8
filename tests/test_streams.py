"""Streaming jobs: results against DuckDB statements, and resuming after a stop
over a feed that lands in several files."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.operators import reference_sql
from larder.sources.tables import table_path
from larder.streaming import sales_streams as ss

QH_KEY = ["site_id", "pod", "bucket_start"]
LATE_KEY = ["site_id", "calendar_date"]


def _dir():
    return tempfile.mkdtemp(prefix="stream-")


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_quarter_hour_matches_sql(spark, oracle, same_rows, request, base):
    path = request.getfixturevalue(base)
    got = ss.run_stream_quarter_hour_sales(spark, path, _dir())
    same_rows(got, oracle(path, reference_sql("stream_quarter_hour_sales", "larder.streaming")), QH_KEY)


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_late_arrivals_matches_sql(spark, oracle, same_rows, request, base):
    path = request.getfixturevalue(base)
    got = ss.run_stream_late_arrivals(spark, path, _dir())
    same_rows(got, oracle(path, reference_sql("stream_late_arrivals", "larder.streaming")), LATE_KEY)


def _land(table: pa.Table, folder: str, parts: range, n_parts: int) -> None:
    """Copy slices of the feed, in loaded_at order, into a landing folder as files."""
    ordered = table.sort_by("loaded_at")
    size = -(-ordered.num_rows // n_parts)
    for i in parts:
        pq.write_table(ordered.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("job,key,sql", [
    (ss.stream_quarter_hour_sales, QH_KEY, "stream_quarter_hour_sales"),
    (ss.stream_late_arrivals, LATE_KEY, "stream_late_arrivals"),
])
def test_resume_after_stop_counts_each_row_once(spark, oracle, same_rows, odd, job, key, sql):
    feed = pq.read_table(table_path(odd, "sales_fact"))
    landing, out = _dir(), _dir()
    _land(feed, landing, range(0, 3), 6)
    job(spark, landing, out, max_files_per_trigger=1)
    _land(feed, landing, range(3, 6), 6)
    resumed = job(spark, landing, out, max_files_per_trigger=1)
    # Running again with nothing new changes nothing.
    again = job(spark, landing, out, max_files_per_trigger=1)
    assert sorted(resumed.collect()) == sorted(again.collect())
    same_rows(resumed, oracle(odd, reference_sql(sql, "larder.streaming")), key)


FEED = pa.schema([
    ("id", pa.int64()), ("site_id", pa.int64()), ("period_id", pa.int64()), ("fact_type_id", pa.int64()),
    ("date_period_dim_id", pa.int64()), ("calendar_date", pa.date32()), ("date_time", pa.timestamp("us")),
    ("pos_id", pa.int64()), ("pod", pa.string()), ("product_sale_type_id", pa.int64()),
    ("product_id", pa.int64()), ("tender_type_id", pa.int64()), ("operation_id", pa.int64()),
    ("operation_kind_id", pa.int64()), ("cash_drawer_id", pa.int64()), ("sale_type_id", pa.int64()),
    ("net_amount", pa.decimal128(18, 4)), ("tax_amount", pa.decimal128(18, 4)),
    ("quantity", pa.decimal128(18, 4)), ("transaction_count", pa.int32()), ("loaded_at", pa.timestamp("us")),
])
SOLD = dt.datetime(2025, 3, 1, 10, 20)


def _land_rows(landing: str, name: str, rows: list[tuple[int, dt.timedelta]]) -> None:
    """Made-up terminal rows of one quarter hour, each an id and how long after it landed."""
    values = [[i, 5, None, 1, 15, SOLD.date(), SOLD, 1, "FC", 1, None, None, None, None, None, None, Decimal("12.5000"), None, None, 2, SOLD + delay]
              for i, delay in rows]
    pq.write_table(pa.Table.from_pylist([dict(zip(FEED.names, v)) for v in values], FEED), os.path.join(landing, name))


def test_rows_over_thirty_days_late_are_dropped_and_counted(spark):
    """One on-time row, its re-sent copy, and one row 31 days late."""
    landing, out = _dir(), _dir()
    _land_rows(landing, "part-000.parquet", [(1, dt.timedelta(minutes=5)), (1, dt.timedelta(minutes=5)), (2, dt.timedelta(days=31))])
    got = ss.stream_quarter_hour_sales(spark, landing, out).collect()
    assert [(r.bucket_start, r.net_amount, r.transaction_count, r.row_count) for r in got] == [
        (dt.datetime(2025, 3, 1, 10, 15), Decimal("12.5000"), 2, 1)]
    assert [(r.site_id, r.dropped_rows) for r in ss.dropped_rows(spark, out).collect()] == [(5, 1)]


def test_copies_that_land_days_later_count_once(spark):
    landing, out = _dir(), _dir()
    for day, rows in enumerate([[(1, 0), (2, 2)], [(3, 3)], [(1, 5), (2, 5)]]):  # ids and days after the sale
        _land_rows(landing, f"part-{day}.parquet", [(i, dt.timedelta(days=d, minutes=5)) for i, d in rows])
        got = ss.stream_late_arrivals(spark, landing, out, max_files_per_trigger=1)
    assert [(r.late_rows, r.total_rows, r.max_delay_hours) for r in got.collect()] == [(2, 3, 72)]


def test_star_presses_in_any_batches_and_after_a_stop(spark):
    """Made-up presses: each report and person with an odd number of them stays a favourite."""
    import random
    from collections import Counter

    from larder.streaming.favourites import apply_favourite_toggles

    r = random.Random(6)
    presses = [(r.choice([1, 2, 3, None]), r.choice([10, 11, 12, 0, None])) for _ in range(300)]
    counts = Counter(p for p in presses if p[0] and p[1])
    want = {(*p, n) for p, n in counts.items() if n % 2}
    for files in (1, 7):
        r.shuffle(presses)
        landing, out = _dir(), _dir()
        for half in range(2):  # the second run goes on where the first one stopped
            for i in range(files):
                part = presses[half::2][i::files]
                pq.write_table(pa.table({"report_id": [a for a, _ in part], "person_id": [b for _, b in part]},
                                        schema=pa.schema([("report_id", pa.int64()), ("person_id", pa.int64())])), f"{landing}/{half}-{i}.parquet")
            stream = spark.readStream.schema("report_id long, person_id long").option("maxFilesPerTrigger", 1).parquet(landing)
            got = apply_favourite_toggles(stream, out)
        assert {tuple(x) for x in got.collect()} == want

"""Ingest jobs: clean tables against DuckDB statements, quarantine reasons and reruns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from larder.operators import reference_sql
from larder.sources import ingest
from larder.sources.tables import Tables

CASES = [
    ("ingest_sales_fact", ingest.run_ingest_sales_fact, ["id"]),
    ("ingest_stock_movements", ingest.run_ingest_stock_movements, ["line_id"]),
]


def _out():
    return tempfile.mkdtemp(prefix="ingest-")


def _runs(out):
    """The run folders a job wrote under ``out``, oldest first."""
    return sorted(os.path.join(out, d) for d in os.listdir(out) if d.startswith("run-"))


@pytest.mark.parametrize("base", ["sf001", "odd"])
@pytest.mark.parametrize("name,run,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, oracle, same_rows, request, base, name, run, key):
    path = request.getfixturevalue(base)
    same_rows(run(spark, path, _out()), oracle(path, reference_sql(name, "larder.sources")), key)


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_cash_sessions_period_tenders(spark, oracle, same_multiset, request, base):
    path = request.getfixturevalue(base)
    got = ingest.run_ingest_cash_sessions(spark, path, _out())
    same_multiset(got, oracle(path, reference_sql("ingest_cash_sessions", "larder.sources")))


def test_cash_sessions_quarantine_broken_references(spark, odd):
    out = _out()
    ingest.run_ingest_cash_sessions(spark, odd, out)
    out = _runs(out)[-1]
    t = Tables(spark, odd)
    drawers = spark.read.parquet(f"{out}/drawer")
    bad_drawers = spark.read.parquet(f"{out}/drawer_quarantine")
    assert drawers.count() + bad_drawers.count() == t.cash_drawer.count()
    assert bad_drawers.join(t.op_period, "period_id", "left_semi").count() == 0
    dts = spark.read.parquet(f"{out}/drawer_tender")
    bad_dts = spark.read.parquet(f"{out}/drawer_tender_quarantine")
    assert dts.count() + bad_dts.count() == t.drawer_tender.count()
    terminals = spark.read.parquet(f"{out}/period_terminal")
    assert terminals.count() == t.op_period.select(F.explode("terminals")).count()


def test_sales_fact_quarantine_and_rerun(spark, odd):
    out = _out()
    first = ingest.run_ingest_sales_fact(spark, odd, out).orderBy("id").collect()
    quarantine = spark.read.parquet(f"{_runs(out)[-1]}/sales_fact_quarantine")
    fact = Tables(spark, odd).sales_fact
    assert len(first) + quarantine.count() == fact.select("id").distinct().count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert os.path.isdir(f"{_runs(out)[-1]}/sales_fact")
    again = ingest.run_ingest_sales_fact(spark, odd, out).orderBy("id").collect()
    assert again == first
    assert len(_runs(out)) == 2


def test_differing_copies_keep_latest_then_larger_net(spark):
    # Made-up feed rows: one id sent three times with different values.
    rows = spark.createDataFrame(
        [(1, "2025-01-01 10:00:00", 5.0), (1, "2025-01-01 11:00:00", 3.0), (1, "2025-01-01 11:00:00", 4.0),
         (2, "2025-01-01 09:00:00", 1.0)],
        "id long, loaded_at string, net_amount double",
    ).withColumn("loaded_at", F.to_timestamp_ntz("loaded_at"))
    got = {r.id: r.net_amount for r in ingest.latest_copy_per_id(rows).collect()}
    assert got == {1: 4.0, 2: 1.0}


def test_movement_header_keeps_foreign_sites(spark, odd):
    out = _out()
    ingest.run_ingest_stock_movements(spark, odd, out)
    header = spark.read.parquet(f"{_runs(out)[-1]}/movement")
    t = Tables(spark, odd)
    assert header.count() == t.stock_movement.count()
    assert "lines" not in header.columns


def test_cash_feed_with_a_renamed_column_fails(spark, odd, tmp_path):
    for name in ("op_period", "cash_drawer", "drawer_tender", "tender_type"):
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        df = df.withColumnRenamed("initial_gt", "first_gt") if name == "cash_drawer" else df
        df.limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="initial_gt: missing"):
        ingest.run_ingest_cash_sessions(spark, str(tmp_path), _out())

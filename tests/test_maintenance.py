"""Transfer decisions on the stored transfers. Every decision here is made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from larder.operators import maintenance as m
from larder.sources.tables import Tables


def test_transfer_decisions(spark, odd):
    t = Tables(spark, odd)
    movement, site = t.stock_movement, t.site
    pending = movement.filter((F.col("movement_type_id") == 2) & ~F.col("is_approved")).orderBy("movement_id") \
        .select("movement_id", "site_id", "from_site_id").limit(3).collect()
    a, b, c = pending
    at = dt.datetime(2025, 12, 1, 12, 0)  # already the next day at the sites
    decisions = spark.createDataFrame([
        (2, a.movement_id, a.site_id, " Approve", 1, "Receiver", at),
        (3, a.movement_id, a.site_id, "decline", 1, "Receiver", at),
        (4, b.movement_id, b.from_site_id, "decline", 2, "Sender", at),
        (5, c.movement_id, c.site_id, "decline", 3, "Receiver", at),
    ], "decision_id long, movement_id long, site_id long, decision string, decided_by long, decided_by_name string, "
       "decided_at timestamp_ntz")
    out = m.apply_transfer_decisions(movement, decisions, site)
    assert out.count() == movement.count() - 1
    got = {r.movement_id: r for r in out.filter(F.col("movement_id").isin(a.movement_id, b.movement_id)).collect()}
    assert got[a.movement_id].is_approved and got[a.movement_id].approved_by_name == "Receiver"
    assert got[a.movement_id].movement_date == dt.date(2025, 12, 2)
    assert not got[b.movement_id].is_approved
    again = m.apply_transfer_decisions(out, decisions, site)
    assert sorted(again.collect()) == sorted(out.collect())

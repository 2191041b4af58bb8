"""Missing days and disagreeing tables, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from larder.operators import completeness as c


def day(n):
    return dt.date(2026, 3, n)


def test_runs_of_missing_days(spark):
    site = spark.createDataFrame([(1, day(1)), (2, day(4)), (3, day(9)), (4, day(1)), (5, day(30))], "site_id long, opened_on date")
    seen = {1: [1, 2, 5, 5, 6, 10], 2: [2, 3, 4, 8, 9], 3: [9, 10], 9: [7]}
    sales = spark.createDataFrame([(s, day(n)) for s, days in seen.items() for n in days], "site_id long, sold_on date")
    stock = spark.createDataFrame([(1, day(3)), (4, day(4))], "site_id long, counted_on date")
    got = sorted(tuple(r) for r in c.feed_gaps({"sales": (sales, "sold_on"), "stock": (stock, "counted_on")}, site).collect())
    assert got == [
        ("sales", 1, day(3), day(4), 2), ("sales", 1, day(7), day(9), 3), ("sales", 2, day(5), day(7), 3),
        ("sales", 2, day(10), day(10), 1), ("sales", 4, day(1), day(10), 10),
        ("stock", 1, day(4), day(4), 1), ("stock", 2, day(4), day(4), 1), ("stock", 4, day(3), day(3), 1),
    ]


SCHEMA = "site long, name string, net decimal(18,4), qty int"
EXPECTED = [(1, "a", D("5"), 1), (1, "a", D("5"), None), (1, "b", None, 2), (2, None, D("1"), 1), (3, "x", D("7"), 0), (4, "y", D("0.02"), 4)]
ACTUAL = [(1, "a", D("10.0099"), 1), (1, "b", None, None), (2, None, D("1.01"), 1), (4, "y", D("0.02"), 4), (5, "z", None, 3)]


def test_disagreements_and_their_mirror_image(spark):
    a, b = spark.createDataFrame(EXPECTED, SCHEMA), spark.createDataFrame(ACTUAL, SCHEMA)
    got = sorted(tuple(r) for r in c.table_reconciliation(a, b, ["site", "name"], ["net", "qty"]).collect())
    assert got == [
        ("1|b", "qty", D(2), None, None, "different"),
        ("2|NULL", "net", D(1), D("1.01"), D("0.01"), "different"),
        ("3|x", "net", D(7), None, None, "missing"), ("3|x", "qty", D(0), None, None, "missing"),
        ("5|z", "net", None, None, None, "extra"), ("5|z", "qty", None, D(3), None, "extra"),
    ]
    turned = {"missing": "extra", "extra": "missing", "different": "different"}
    back = c.table_reconciliation(b, a, ["site", "name"], ["net", "qty"]).collect()
    assert {(r.row_key, r.measure, r.actual, r.expected, r.difference and -r.difference, turned[r.status]) for r in back} == set(got)


@pytest.mark.parametrize("same_rows", [False, True])
def test_one_planted_difference_among_many_rows(spark, same_rows):
    a = spark.range(20_000).select("id", (F.col("id") % 97).cast("decimal(18,4)").alias("net"))
    b = a.withColumn("net", F.when(F.col("id") == 12_345, F.col("net") + 1).otherwise(F.col("net"))).filter("id != 777")
    got = {(r.row_key, r.status) for r in c.table_reconciliation(a, b, ["id"], ["net"], same_rows=same_rows).collect()}
    assert got == {("12345", "different"), ("777", "missing")}
    left, right = c.differing_ranges(a, b, ["id"], ["net"])
    assert left.count() < 50 and right.count() == left.count() - 1

"""As-of joins and stock layers on small hand-made tables."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from larder.jobs import grain_split
from larder.operators import reference_sql, stock_value
from larder.plans.as_of import as_of_join
from larder.sources.tables import SCHEMAS_DDL, Tables


def test_as_of_join_equals_a_plain_search(spark):
    r, start = random.Random(2), dt.date(2024, 1, 20)
    days = [start + dt.timedelta(d) for d in range(500)]
    history = [(r.choice("abc"), r.choice(days), i, i * 10) for i in range(60)] + [("a", None, 99, 1)]
    rows = [(i, r.choice(["a", "b", "c", "d", None]), r.choice(days + [None])) for i in range(400)]
    got = as_of_join(spark.createDataFrame(rows, "id long, k string, day date"),
                     spark.createDataFrame(history, "k string, since date, n long, price long"), ["k"], "day", "since", "n")
    assert got.columns == ["id", "k", "day", "since", "price"]
    for i, k, day, since, price in got.collect():
        fits = [(s, n, p) for key, s, n, p in history if key == k and s and day and s <= day]
        best = max(fits, default=(None, None, None))
        assert (since, price) == (best[0], best[2])
    assert got.count() == len(rows)


def test_newest_deliveries_are_what_is_left(spark):
    def table(name, rows):  # columns that the rows leave out are NULL
        names = list(rows[0])
        whole = spark.createDataFrame([], SCHEMAS_DDL[name])
        wanted = [f for f in whole.schema.fields if f.name in names]
        data = [tuple(row.get(f.name) for f in wanted) for row in rows]
        return whole.unionByName(spark.createDataFrame(data, type(whole.schema)(wanted)), allowMissingColumns=True)

    day = lambda n: dt.date(2025, 9, n)
    balance = table("stock_balance", [
        dict(balance_id=b, site_id=1, item_id=i, business_date=day(d), close_qty_is_actual=actual, actual_closed_qty=a, theo_closed_qty=D(theo))
        for b, i, d, actual, a, theo in [(1, 7, 9, True, D(500), 1), (2, 7, 10, True, D(50), 1), (3, 8, 10, True, None, 30), (4, 9, 10, True, D(0), 5)]])
    items = table("stock_item", [dict(item_id=i, default_physical_id=70 + i, portions_per_unit=D(10)) for i in (7, 8, 9)])
    line = lambda item, qty, price: dict(physical_item_id=70 + item, qty_total=qty, unit_price=price)
    movement = table("stock_movement", [
        dict(movement_id=n, movement_type_id=kind, site_id=1, movement_date=day(d), lines=lines) for n, kind, d, lines in [
            (1, 3, 2, [line(7, 9, D(1))]), (2, 3, 5, [line(7, 3, D(2)), line(8, None, D(2))]), (3, 3, 8, [line(7, 1, D(3)), line(7, 1, None)]),
            (4, 3, 11, [line(7, 9, D(9))]), (5, 2, 9, [line(7, 9, D(9))]), (6, 3, 7, [line(8, 2, D(4))])]])
    got = {tuple(r)[1:] for r in stock_value.stock_age_layers(balance, movement, items).collect()}
    assert got == {(7, day(8), D(20), 3.0, 2), (7, day(5), D(30), 6.0, 5), (8, day(7), D(20), 8.0, 3), (8, None, D(10), None, None)}


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_fact_by_grain(spark, oracle, same_rows, request, base, tmp_path):
    path = request.getfixturevalue(base)
    got = grain_split.run_fact_grain_split(spark, path, f"{tmp_path}/grains")
    same_rows(got, oracle(path, reference_sql("fact_grain_split", "larder.jobs")), ["date_period_dim_id", "grain", "month"])
    fact = Tables(spark, path).sales_fact.distinct()
    written = spark.read.parquet(f"{tmp_path}/grains").select(*fact.columns)
    assert written.count() == fact.count() and written.exceptAll(fact).isEmpty()

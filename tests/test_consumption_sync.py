"""Stock balances brought in line with product usage."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.jobs import consumption_sync as cs
from larder.operators import reference_sql
from larder.sources.tables import Tables, schema_of


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_matches_sql(spark, oracle, same_rows, request, base):
    path = request.getfixturevalue(base)
    got = cs.run_stock_consumption_sync(spark, path)
    same_rows(got, oracle(path, reference_sql("stock_consumption_sync", "larder.jobs")), cs.KEYS)


def test_runs_rewrite_only_what_changed(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    catalogue = (t.menu_item, t.stock_item)
    once = cs.stock_consumption_sync(t.stock_balance, t.product_mix, *catalogue, f"{tmp_path}/1")
    table = once.drop("status")
    assert once.filter("status = 'created'").count() and once.select("balance_id").distinct().count() == once.count()

    again = cs.stock_consumption_sync(table, t.product_mix, *catalogue, f"{tmp_path}/2")
    assert [r.status for r in again.select("status").distinct().collect()] == ["same"]
    assert spark.read.parquet(f"{tmp_path}/2/changes").isEmpty()

    # A corrected sale of one day changes its ingredients from that day on, and nothing else.
    site, day, product = t.product_mix.filter("sales_qty > 0 and calendar_date >= '2025-11-01'").join(
        t.menu_item.filter("exists(recipe, r -> r.raw_item_id is not null and not coalesce(r.is_deleted, false))"), "product_id").join(
        t.stock_balance.select("site_id", F.col("business_date").alias("calendar_date")), ["site_id", "calendar_date"], "left_semi").orderBy(
        "calendar_date", "site_id", "product_id").select("site_id", "calendar_date", "product_id").first()
    hit = (F.col("site_id") == site) & (F.col("calendar_date") == F.lit(day)) & (F.col("product_id") == product)
    mix = t.product_mix.withColumn("sales_qty", F.when(hit, F.col("sales_qty") + 7).otherwise(F.col("sales_qty")))
    digests = spark.read.parquet(f"{tmp_path}/1/digests")
    known = cs.input_digests(table, t.product_mix, *catalogue)
    assert cs.changed_since(known, digests).isEmpty()
    assert [tuple(r) for r in cs.changed_since(cs.input_digests(table, mix, *catalogue), digests).collect()] == [(site, day)]

    whole = cs.stock_consumption_sync(table, mix, *catalogue, f"{tmp_path}/3")
    partly = cs.stock_consumption_sync(table, mix, *catalogue, f"{tmp_path}/4", digests)
    assert partly.count() == whole.count() and partly.exceptAll(whole).isEmpty()
    changes = spark.read.parquet(f"{tmp_path}/4/changes")
    assert not changes.isEmpty() and changes.filter((F.col("business_date") < F.lit(day)) | (F.col("site_id") != site)).isEmpty()


def test_one_shuffle_serves_usage_and_roll_forward(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = cs.recompute(t.stock_balance, t.product_mix, t.menu_item, t.stock_item)
    after_shuffle = rows._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[0]
    assert "Window" in after_shuffle and "Aggregate" in after_shuffle and after_shuffle.count("- Sort [") == 1


def test_repeated_missing_and_odd_rows(spark, tmp_path):
    # Made-up stock of two items: one balance comes twice, one lacks its item, and item 10 has none on the second day.
    first, second, third = (dt.date(2025, 3, d) for d in (1, 2, 3))

    def table(name, *rows):
        schema = schema_of(name)
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    def stored(i, day, item, delivered, period=7):
        none = dict.fromkeys(("open_qty", "transfer_qty", "raw_waste_qty", "theo_consumed_qty", "theo_closed_qty"), Decimal(0))
        return none | {"balance_id": i, "stock_period_id": period, "site_id": 1, "business_date": day, "item_id": item,
                       "delivered_qty": Decimal(delivered), "start_is_theo": True, "close_qty_is_actual": False, "waste": []}

    def sold(i, day, units, crew=0):
        other = dict.fromkeys((f"{k}_qty" for k in ("promo", "discount", "manager", "waste", "refund")), Decimal(0))
        return other | {"row_id": i, "site_id": 1, "calendar_date": day, "product_id": 5, "sales_qty": Decimal(units),
                        "crew_qty": None if crew is None else Decimal(crew)}

    balance = table("stock_balance", stored(4, first, 10, 90, 9), stored(2, first, 10, 20), stored(3, second, 11, 5),
                    stored(1, second, None, 1, None))
    # Sales on a day without stock use nothing; an unknown quantity beside a known one counts as 0.
    mix = table("product_mix", sold(1, first, 3), sold(2, first, 1, None), sold(3, second, 4), sold(4, third, 8))
    menu = table("menu_item", {"product_id": 5, "concept_id": 1, "product_code": "5", "recipe": [(10, None, None, Decimal(2), None)]})
    items = table("stock_item", {"item_id": 10, "portions_per_unit": Decimal(1), "units_in_carton": 1, "prices": []})
    got = cs.stock_consumption_sync(balance, mix, menu, items, f"{tmp_path}/sync")
    # A balance without an item belongs to no history, so its stored row stays beside the new one.
    assert sorted((str(r.item_id), r.business_date.day, r.stock_period_id, int(r.delivered_qty), int(r.theo_consumed_qty),
                   int(r.theo_closed_qty), r.status) for r in got.collect()) == [
        ("10", 1, 7, 20, 8, 12, "changed"), ("10", 2, 7, 0, 8, 4, "created"), ("11", 2, 7, 5, 0, 5, "changed"),
        ("None", 2, None, 1, 0, 0, "same"), ("None", 2, None, 1, 0, 1, "changed")]

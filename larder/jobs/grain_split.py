"""Split the mixed sales fact into one table per grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.common import conform, distinct_ids, fresh_dir
from larder.sources.tables import Tables

DIMENSIONS = ("pos_id", "pod", "product_id", "tender_type_id", "operation_id", "operation_kind_id", "cash_drawer_id", "sale_type_id")
FACT_GRAIN_SPLIT_COLUMNS = (
    "date_period_dim_id long, grain string, month date, row_count long, net_amount decimal(38,4), tax_amount decimal(38,4), "
    "transaction_count long"
)


def grain() -> Column:
    """The names of the dimensions that a row sets, joined by ``+``; ``site`` where it sets none."""
    absent = {c: F.coalesce(F.col(c), F.lit(0)) == 0 for c in DIMENSIONS} | {"pod": F.trim(F.coalesce("pod", F.lit(""))) == ""}
    names = F.concat_ws("+", *[F.when(~absent[c], F.lit(c)) for c in DIMENSIONS])
    return F.when(names == "", "site").otherwise(names)


def fact_grain_split(fact: DataFrame, path: str) -> DataFrame:
    """Write every fact row into the table of its grain and return what each table holds by month.

    The new folder ``path`` has a folder ``period=<date_period_dim_id>/grain=<grain>`` for each
    table, with the fact's own columns; a report that reads one never adds up two grains."""
    rows = distinct_ids(fact).withColumns({"period": F.col("date_period_dim_id"), "grain": grain()})
    # Large grains are spread over several tasks, small ones fill one file.
    rows.hint("rebalance", "period", "grain").write.partitionBy("period", "grain").parquet(path)
    tables = fact.sparkSession.read.schema(rows.schema).parquet(path)
    sums = tables.groupBy("date_period_dim_id", "grain", F.trunc("calendar_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("net_amount").alias("net_amount"),
        F.sum(F.coalesce("tax_amount", F.lit(0))).alias("tax_amount"), F.sum("transaction_count").alias("transaction_count"))
    return conform(sums, FACT_GRAIN_SPLIT_COLUMNS)


def run_fact_grain_split(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    return fact_grain_split(Tables(spark, base).sales_fact, path or fresh_dir(spark, "fact_grains"))

"""Named slices of the multi-grain sales fact.

The fact mixes terminal rows, pod and site rollups, product, tender and operation
rows in one table; a grain leaves the other dimension columns NULL. Summing the wrong
slice double counts, so every report picks one of these predicates. All of them test
stored columns only, so Catalyst pushes them into the Parquet scan. The sales reports
use their usual slice by default and take another as ``predicate`` (for example the
terminal slice for the hourly grid, to compare reports on one slice).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder import config
from larder.functions.columns import null_or_empty, null_or_zero

_NULL_DIMENSIONS = (
    "product_id",
    "tender_type_id",
    "operation_id",
    "operation_kind_id",
    "cash_drawer_id",
    "sale_type_id",
)


def _dimensions_null() -> Column:
    cond = F.lit(True)
    for c in _NULL_DIMENSIONS:
        cond = cond & F.col(c).isNull()
    return cond


def base(any_sale_type: bool = False) -> Column:
    """Quarter-hour rows of product sales with no product, tender or operation dimension."""
    cond = (F.col("date_period_dim_id") == config.QUARTER_HOUR_GRAIN) & _dimensions_null()
    if any_sale_type:
        return cond & F.col("product_sale_type_id").isNotNull()
    return cond & (F.col("product_sale_type_id") == config.PRODUCT_SALE)


def has_pod() -> Column:
    return F.col("pod").isNotNull() & (F.col("pod") != "")


def terminal(any_sale_type: bool = False) -> Column:
    """Per-terminal rows: a terminal and a pod."""
    return base(any_sale_type) & ~null_or_zero("pos_id") & has_pod()


def site_rollup() -> Column:
    """Whole-site rollup rows: no terminal and no pod."""
    return base() & null_or_empty("pod") & null_or_zero("pos_id")


def pod_any() -> Column:
    """Rows that carry a pod, whatever the terminal."""
    return base() & has_pod()


def pod_with_pos() -> Column:
    """Rows that carry a pod and a non-NULL terminal (0 allowed)."""
    return pod_any() & F.col("pos_id").isNotNull()


def product_rows() -> Column:
    """Quarter-hour product rows with no terminal, operation kind or sale type.

    The product must also belong to the site's concept; that part is a join
    (see ``larder.plans.facts.product_slice``).
    """
    return (
        (F.col("date_period_dim_id") == config.QUARTER_HOUR_GRAIN)
        & (F.col("fact_type_id") == 2)
        & null_or_zero("pos_id")
        & null_or_zero("operation_kind_id")
        & null_or_zero("sale_type_id")
        & F.col("product_id").isNotNull()
    )

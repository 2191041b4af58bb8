"""Column expressions shared by the reports. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_or_zero(c: str | Column) -> Column:
    """An absent key: NULL or 0."""
    return F.coalesce(col(c), F.lit(0)) == 0


def null_or_empty(c: str | Column) -> Column:
    return col(c).isNull() | (col(c) == "")


def nz(c: str | Column) -> Column:
    """NULL as 0."""
    return F.coalesce(col(c), F.lit(0))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; 0 when the divisor is 0 or NULL."""
    d = col(den).cast("double")
    return F.when(F.coalesce(d, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(col(num).cast("double") / d)


def percent_of(num: str | Column, den: str | Column) -> Column:
    """100 x num / den as a double; 0 when the divisor is 0 or NULL."""
    d = col(den).cast("double")
    return F.when(F.coalesce(d, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * col(num).cast("double") / d
    )


def growth(cy: str | Column, py: str | Column) -> Column:
    """Percent increase of cy over py; 0 when py is 0."""
    p = col(py).cast("double")
    return F.when(F.coalesce(p, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (col(cy).cast("double") - p) / p
    )


def percent_or_null(num: str | Column, den: str | Column) -> Column:
    """100 x num / den as a double; NULL when the divisor is 0 or NULL."""
    d = col(den).cast("double")
    return F.when(d != 0, F.lit(100.0) * col(num).cast("double") / d)


def local_time(ts: str | Column, tz: str = config.LOCAL_TZ) -> Column:
    """UTC wall-clock timestamp converted to the sites' local wall clock."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col(ts))


def hour_label(h: str | Column) -> Column:
    """'00-01' .. '23-24'."""
    return F.format_string("%02d-%02d", col(h), col(h) + 1)


def pod_name(pod: str | Column) -> Column:
    """Display name of a pod code; unknown codes keep the code."""
    expr = None
    for code, name in config.POD_NAMES.items():
        expr = (F.when(col(pod) == code, F.lit(name)) if expr is None
                else expr.when(col(pod) == code, F.lit(name)))
    return expr.otherwise(col(pod))


def pod_sort(pod: str | Column) -> Column:
    """Sort weight of a pod in the sales reports; 'Total' sorts first."""
    expr = F.when(col(pod) == "Total", F.lit(0))
    for code, w in config.POD_SORT.items():
        expr = expr.when(col(pod) == code, F.lit(w))
    return expr.otherwise(F.lit(config.POD_SORT_OTHER))


def site_display_name(display: str | Column = "display_name", name: str | Column = "name") -> Column:
    return F.coalesce(col(display), col(name))


def transfer_tax_rate(country: str | Column) -> Column:
    """Sales tax rate on a transfer by the receiving site's country."""
    return F.when(
        F.upper(F.trim(col(country))).isin(*config.HIGH_TAX_COUNTRIES),
        F.lit(config.HIGH_TAX_RATE).cast("decimal(4,2)"),
    ).otherwise(F.lit(config.LOW_TAX_RATE).cast("decimal(4,2)"))


def week_start_sunday(d: str | Column) -> Column:
    return F.date_sub(col(d), F.dayofweek(col(d)) - 1)


def week_start_monday(d: str | Column) -> Column:
    return F.date_trunc("week", col(d)).cast("date")

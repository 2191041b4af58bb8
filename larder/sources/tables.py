"""Declared schemas of the back-office tables and a reader that enforces them.

Every table is one Parquet dataset named after the table inside a base folder.
Schemas are declared, never inferred. Spark reads a missing column as NULL, so jobs
that load a feed call ``check_schema`` first, which fails where the files have drifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.plans.common import ALL, Scope

# Column declarations of the back-office tables (Spark DDL).
SCHEMAS_DDL: dict[str, str] = {
    "site": (
        "site_id BIGINT, concept_id BIGINT, site_code STRING, name STRING, display_name STRING, "
        "country_code STRING, is_active BOOLEAN, opened_on DATE"
    ),
    "tender_type": (
        "id BIGINT, concept_id BIGINT, tender_code BIGINT, name STRING, category STRING, "
        "sort_order INT, is_cash BOOLEAN, is_delivery BOOLEAN, is_mobile_eftpos BOOLEAN"
    ),
    "menu_item": (
        "product_id BIGINT, concept_id BIGINT, product_code STRING, name STRING, brand_type STRING, "
        "is_cafe BOOLEAN, is_combo BOOLEAN, list_price DECIMAL(18,4), "
        "recipe ARRAY<STRUCT<raw_item_id: BIGINT, wrin: STRING, sub_product_code: STRING, "
        "qty: DECIMAL(18,4), is_deleted: BOOLEAN>>"
    ),
    "stock_item": (
        "item_id BIGINT, concept_id BIGINT, wrin STRING, item_name STRING, item_type STRING, "
        "default_physical_id BIGINT, unit_name STRING, units_in_carton INT, units_in_inner INT, "
        "portions_per_unit DECIMAL(18,4), count_frequency_id BIGINT, is_active BOOLEAN, "
        "is_wasteable BOOLEAN, prices ARRAY<STRUCT<effective: DATE, value: DECIMAL(18,5)>>"
    ),
    "sales_fact": (
        "id BIGINT, site_id BIGINT, period_id BIGINT, fact_type_id BIGINT, date_period_dim_id BIGINT, "
        "calendar_date DATE, date_time TIMESTAMP_NTZ, pos_id BIGINT, pod STRING, "
        "product_sale_type_id BIGINT, product_id BIGINT, tender_type_id BIGINT, operation_id BIGINT, "
        "operation_kind_id BIGINT, cash_drawer_id BIGINT, sale_type_id BIGINT, "
        "net_amount DECIMAL(18,4), tax_amount DECIMAL(18,4), quantity DECIMAL(18,4), "
        "transaction_count INT, loaded_at TIMESTAMP_NTZ"
    ),
    "sales_forecast": (
        "forecast_id BIGINT, site_id BIGINT, start_date_time TIMESTAMP_NTZ, "
        "projected_sales_excl_tax DECIMAL(18,4)"
    ),
    "product_mix": (
        "row_id BIGINT, site_id BIGINT, calendar_date DATE, product_id BIGINT, "
        "sales_net_amt DECIMAL(18,4), sales_gross_amt DECIMAL(18,4), sales_qty DECIMAL(18,4), "
        "promo_net_amt DECIMAL(18,4), promo_gross_amt DECIMAL(18,4), promo_qty DECIMAL(18,4), "
        "discount_net_amt DECIMAL(18,4), discount_gross_amt DECIMAL(18,4), discount_qty DECIMAL(18,4), "
        "crew_net_amt DECIMAL(18,4), crew_gross_amt DECIMAL(18,4), crew_qty DECIMAL(18,4), "
        "manager_net_amt DECIMAL(18,4), manager_gross_amt DECIMAL(18,4), manager_qty DECIMAL(18,4), "
        "waste_net_amt DECIMAL(18,4), waste_gross_amt DECIMAL(18,4), waste_qty DECIMAL(18,4), "
        "refund_net_amt DECIMAL(18,4), refund_gross_amt DECIMAL(18,4), refund_qty DECIMAL(18,4), "
        "total_net_amt DECIMAL(18,4), total_gross_amt DECIMAL(18,4)"
    ),
    "op_period": (
        "period_id BIGINT, site_id BIGINT, bus_date DATE, total_variance DECIMAL(18,4), "
        "tenders ARRAY<STRUCT<tender_type_id: BIGINT, expected_amount: DECIMAL(18,4), "
        "counted_amount: DECIMAL(18,4), transaction_count: INT>>, "
        "terminals ARRAY<STRUCT<pos_id: BIGINT, pod: STRING>>"
    ),
    "cash_drawer": (
        "drawer_id BIGINT, period_id BIGINT, pos_id BIGINT, operator_user_id BIGINT, "
        "initial_gt DECIMAL(18,4), final_gt DECIMAL(18,4), tax_amount DECIMAL(18,4), "
        "non_product_sales DECIMAL(18,4), gift_coupon_sales DECIMAL(18,4), "
        "promo_amount DECIMAL(18,4), promo_count INT, discount_amount DECIMAL(18,4), discount_count INT, "
        "crew_meals_amount DECIMAL(18,4), crew_meals_count INT, manager_meals_amount DECIMAL(18,4), "
        "manager_meals_count INT, reduction_before_total DECIMAL(18,4), "
        "reduction_after_total DECIMAL(18,4), reduction_count INT"
    ),
    "drawer_tender": (
        "drawer_tender_id BIGINT, drawer_id BIGINT, tender_type_id BIGINT, "
        "expected_amount DECIMAL(18,4), counted_amount DECIMAL(18,4), drawer_amount DECIMAL(18,4), "
        "refund_amount DECIMAL(18,4), refund_count INT, transaction_count INT"
    ),
    "stock_balance": (
        "balance_id BIGINT, stock_period_id BIGINT, site_id BIGINT, business_date DATE, item_id BIGINT, "
        "open_qty DECIMAL(18,4), delivered_qty DECIMAL(18,4), transfer_qty DECIMAL(18,4), "
        "raw_waste_qty DECIMAL(18,4), theo_consumed_qty DECIMAL(18,4), theo_closed_qty DECIMAL(18,4), "
        "actual_closed_qty DECIMAL(18,4), item_cost_at_close DECIMAL(18,4), start_is_theo BOOLEAN, "
        "close_qty_is_actual BOOLEAN, "
        "waste ARRAY<STRUCT<shift_order: INT, shift_label: STRING, waste_qty: DECIMAL(18,4), "
        "cost_per_unit: DECIMAL(18,4)>>"
    ),
    "stock_movement": (
        "movement_id BIGINT, movement_type_id BIGINT, site_id BIGINT, from_site_id BIGINT, "
        "movement_date DATE, created_at TIMESTAMP_NTZ, created_by BIGINT, created_by_name STRING, "
        "net_amount DECIMAL(18,4), tax_amount DECIMAL(18,4), gross_amount DECIMAL(18,4), "
        "is_approved BOOLEAN, approved_by BIGINT, approved_by_name STRING, approved_at TIMESTAMP_NTZ, "
        "comment STRING, "
        "lines ARRAY<STRUCT<line_id: BIGINT, physical_item_id: BIGINT, description: STRING, "
        "qty_cases: INT, qty_inners: INT, qty_loose: INT, qty_total: INT, "
        "unit_price: DECIMAL(18,5), net_amount: DECIMAL(18,4)>>"
    ),
    "transfer_decision": (
        "decision_id BIGINT, movement_id BIGINT, site_id BIGINT, decision STRING, decided_at TIMESTAMP_NTZ, "
        "decided_by BIGINT, decided_by_name STRING"
    ),
    "public_holiday": (
        "holiday_id BIGINT, name STRING, holiday_date DATE, country_code STRING, is_mondayisable BOOLEAN, "
        "mondayised_from_id BIGINT"
    ),
    "roster_week": (
        "roster_week_id BIGINT, site_id BIGINT, start_date DATE, end_date DATE, schedule_status_id BIGINT, "
        "is_sandbox BOOLEAN, holidays ARRAY<STRUCT<week_review_id: BIGINT, holiday_id: BIGINT, "
        "holiday_date: DATE, is_complete: BOOLEAN>>"
    ),
    "employee": (
        "employee_id BIGINT, person_id BIGINT, name STRING, home_site_id BIGINT, is_active BOOLEAN, "
        "is_manager BOOLEAN, started_on DATE, ended_on DATE, "
        "holiday_reviews ARRAY<STRUCT<review_id: BIGINT, week_review_id: BIGINT, week_end_date: DATE, "
        "holiday_date: DATE, is_entitled_by_system: BOOLEAN, is_entitled_by_override: BOOLEAN, is_observed: BOOLEAN>>, "
        "leave_balances ARRAY<STRUCT<balance_id: BIGINT, leave_type_id: BIGINT, balance_date: DATE, "
        "setup: DECIMAL(18,4), accrued: DECIMAL(18,4), taken: DECIMAL(18,4), adjustments: DECIMAL(18,4), "
        "available: DECIMAL(18,4)>>, "
        "leave_requests ARRAY<STRUCT<request_id: BIGINT, leave_type_id: BIGINT, start_date: DATE, end_date: DATE, "
        "hours: DECIMAL(18,4)>>, "
        "favourites ARRAY<STRUCT<favourite_id: BIGINT, report_id: BIGINT, person_id: BIGINT>>"
    ),
}

TABLE_NAMES = tuple(SCHEMAS_DDL)


def schema_of(name: str) -> StructType:
    """The declared StructType of a table (needs an active Spark session to parse)."""
    return StructType.fromDDL(SCHEMAS_DDL[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from `base` with its declared schema.

    Parquet column pruning and filter pushdown still apply: callers select and
    filter afterwards and Catalyst moves both into the scan.
    """
    return spark.read.schema(SCHEMAS_DDL[name]).parquet(table_path(base, name))


def check_schema(spark: SparkSession, base: str, name: str) -> None:
    """Raise where the stored table lacks a declared column or has it with another type."""
    stored = {f.name: f.dataType.simpleString() for f in spark.read.parquet(table_path(base, name)).schema}
    wrong = [f"{f.name}: {stored.get(f.name, 'missing')}, declared {f.dataType.simpleString()}"
             for f in schema_of(name) if stored.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{name} does not have its declared schema: {'; '.join(wrong)}")


# The site and date columns a scope filters on, per table (None: not filtered that way).
SCOPE_COLUMNS: dict[str, tuple[str | None, str | None]] = {
    "sales_fact": ("site_id", "calendar_date"),
    "sales_forecast": ("site_id", None),
    "product_mix": ("site_id", "calendar_date"),
    "op_period": ("site_id", "bus_date"),
    "stock_balance": ("site_id", "business_date"),
}


class Tables:
    """Lazy accessor for the tables of one base folder: ``Tables(spark, base).sales_fact``.

    With a ``scope`` (sites and dates), every table is filtered on read: tables with
    site and date columns directly, so the predicates reach the Parquet scans; drawers
    and drawer tenders through a semi join with the scoped periods and drawers; stock
    movements on either end's site and the movement date. Dimensions (sites and the
    catalogues) are not filtered, so names of sites outside the scope still resolve.
    """

    def __init__(self, spark: SparkSession, base: str, scope: Scope = ALL):
        self.spark = spark
        self.base = base
        self.scope = scope

    def _scoped(self) -> bool:
        s = self.scope
        return s is not None and (s.sites is not None or s.start is not None or s.end is not None)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS_DDL:
            raise AttributeError(name)
        df = read_table(self.spark, self.base, name)
        if not self._scoped():
            return df
        if name in SCOPE_COLUMNS:
            site_col, date_col = SCOPE_COLUMNS[name]
            return self.scope.apply(df, site_col, date_col)
        if name == "cash_drawer":
            return df.join(self.op_period.select("period_id"), "period_id", "left_semi")
        if name == "drawer_tender":
            return df.join(self.cash_drawer.select("drawer_id"), "drawer_id", "left_semi")
        if name == "stock_movement":
            if self.scope.sites is not None:
                sites = list(self.scope.sites)
                df = df.filter(F.col("site_id").isin(sites) | F.col("from_site_id").isin(sites))
            return Scope(None, self.scope.start, self.scope.end).apply(df, "site_id", "movement_date")
        return df

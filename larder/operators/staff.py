"""Staff reports: public holidays under review, leave requests with their balances, and
report favourites moved from employees to persons.

An employee's reviews, balances, requests and favourites are arrays in the employee's
row, so what concerns one employee is worked out in the row, without a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import null_or_zero, nz
from larder.plans.common import conform, fresh_dir
from larder.sources.tables import Tables

PAY_WEEK_CLOSED = 5  # roster week status that closes the pay week
FAVOURITES_MIGRATION_COLUMNS = (
    "favourite_id long, report_id long, person_id long, employee_id long, resolved boolean"
)


def person_favourites(employee: DataFrame) -> DataFrame:
    """Every favourite with its person (the employee's where it has none) and ``state``:
    'kept', 'repeat' (the person has the report under a lower id) or 'unresolved' (no person)."""
    rows = employee.select("employee_id", F.col("person_id").alias("own"), F.explode("favourites").alias("f"))
    person = F.when(~null_or_zero("f.person_id"), F.col("f.person_id")).when(~null_or_zero("own"), F.col("own"))
    rows = rows.select("f.favourite_id", "f.report_id", person.alias("person_id"), "employee_id")
    first = rows.filter("person_id is not null").groupBy(
        F.col("report_id").alias("_report"), F.col("person_id").alias("_person")).agg(F.min("favourite_id").alias("first"))
    rows = rows.join(first, F.col("report_id").eqNullSafe(F.col("_report")) & (F.col("person_id") == F.col("_person")), "left")
    state = F.when(F.col("person_id").isNull(), "unresolved").when(F.col("favourite_id") > F.col("first"), "repeat")
    return rows.select("favourite_id", "report_id", "person_id", "employee_id", state.otherwise("kept").alias("state"))


def favourites_migration(employee: DataFrame, path: str) -> DataFrame:
    """Move report favourites to person keys and return those that are left.

    All are written to the new folder ``path``, one subfolder per state, so the removed
    repeats and the unresolved rows can be listed from there."""
    rows = person_favourites(employee)
    rows.write.partitionBy("state").parquet(path)
    written = employee.sparkSession.read.schema(rows.schema).parquet(path).filter(F.col("state") != "repeat")
    return conform(written.withColumn("resolved", F.col("state") == "kept"), FAVOURITES_MIGRATION_COLUMNS)


HOLIDAY_OBSERVANCE_COLUMNS = (
    "review_id long, site_id long, employee_id long, employee_name string, week_end_date date, holiday_name string, "
    "holiday_date date, is_mondayisable boolean, holiday_type string, original_date date, review_date date, "
    "is_observed boolean, is_entitled_by_system boolean, is_entitled_by_override boolean, week_review_complete boolean"
)


def holiday_observance(employee: DataFrame, roster_week: DataFrame, public_holiday: DataFrame, site: int | None = None,
                       employee_id: int | None = None, week_end_date: dt.date | str | None = None,
                       observed_only: bool = False) -> DataFrame:
    """Per employee and week, the public holidays under review and which dates are observed.

    A holiday and its Monday substitute are separate rows; a substitute shows the date of
    the holiday it stands for. Reviews whose week or holiday is gone, and those of draft
    weeks, are left out. The optional filters pick one site, employee or week."""
    reviews = employee.select("employee_id", F.col("name").alias("employee_name"), F.explode("holiday_reviews").alias("r"))
    reviews = reviews.filter(F.col("r.week_end_date").isNotNull())
    weeks = roster_week.filter(~F.col("is_sandbox"))
    if employee_id is not None:
        reviews = reviews.filter(F.col("employee_id") == int(employee_id))
    if week_end_date is not None:
        reviews = reviews.filter(F.col("r.week_end_date") == F.lit(week_end_date).cast("date"))
    if observed_only:
        reviews = reviews.filter("r.is_observed")
    if site is not None:
        weeks = weeks.filter(F.col("site_id") == int(site))
    reviews = reviews.select("employee_id", "employee_name", F.col("r.holiday_date").alias("review_date"), "r.review_id",
                             "r.week_review_id", "r.week_end_date", "r.is_observed", "r.is_entitled_by_system",
                             "r.is_entitled_by_override")
    weeks = weeks.select("site_id", F.explode("holidays").alias("h")).select(
        "site_id", "h.week_review_id", "h.holiday_id", F.col("h.is_complete").alias("week_review_complete"))
    first = public_holiday.select(F.col("holiday_id").alias("mondayised_from_id"), F.col("holiday_date").alias("_first"))
    original = null_or_zero("mondayised_from_id")
    holidays = public_holiday.join(first, "mondayised_from_id", "left").select(
        "holiday_id", F.col("name").alias("holiday_name"), "holiday_date", "is_mondayisable",
        F.when(original, "Original").otherwise("Mondayized").alias("holiday_type"),
        F.when(original, F.col("holiday_date")).otherwise(F.col("_first")).alias("original_date"))
    return conform(reviews.join(weeks, "week_review_id").join(holidays, "holiday_id"), HOLIDAY_OBSERVANCE_COLUMNS)


LEAVE_RELEASE_DETAIL_COLUMNS = (
    "request_id long, employee_id long, leave_type_id long, start_date date, balance_date date, "
    "available decimal(38,4), stored_available decimal(38,4), difference decimal(38,4), roster_week_id long, "
    "schedule_status_id long, is_closed boolean, holidays_observed long"
)


def _latest_balance(request: Column) -> Column:
    """The employee's last balance of the request's leave type on or before its first day."""
    fits = F.filter("leave_balances", lambda b: (b["leave_type_id"] == request["leave_type_id"])
                    & (b["balance_date"] <= request["start_date"]))
    return F.array_max(F.transform(fits, lambda b: F.struct(
        b["balance_date"].alias("balance_date"), b["balance_id"].alias("balance_id"),
        (nz(b["setup"]) + nz(b["accrued"]) - nz(b["taken"]) + nz(b["adjustments"])).alias("available"),
        b["available"].alias("stored_available"))))


def _observed_dates(request: Column) -> Column:
    seen = F.filter("holiday_reviews", lambda r: r["is_observed"]
                    & r["holiday_date"].between(request["start_date"], request["end_date"]))
    return F.size(F.array_distinct(F.transform(seen, lambda r: r["holiday_date"])))


def leave_release_detail(employee: DataFrame, roster_week: DataFrame) -> DataFrame:
    """Each leave request with the balance as of its first day, the status of the roster
    week at the employee's home site, and the number of holidays observed during it.

    The available balance is worked out from its parts and set beside the stored value."""
    r = F.col("r")
    requests = employee.select("*", F.explode("leave_requests").alias("r")).select(
        "employee_id", "home_site_id", "r.request_id", "r.leave_type_id", "r.start_date",
        _latest_balance(r).alias("b"), _observed_dates(r).alias("holidays_observed"))
    day = F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("start_date")
    weeks = roster_week.filter(~F.col("is_sandbox")).select(
        F.col("site_id").alias("home_site_id"), day, F.struct("roster_week_id", "schedule_status_id").alias("w"))
    weeks = weeks.groupBy("home_site_id", "start_date").agg(F.min("w").alias("w"))
    out = requests.join(weeks, ["home_site_id", "start_date"], "left").select(
        "*", "b.*", "w.*", (F.col("b.stored_available") - F.col("b.available")).alias("difference"),
        (F.col("w.schedule_status_id") == PAY_WEEK_CLOSED).alias("is_closed"))
    return conform(out, LEAVE_RELEASE_DETAIL_COLUMNS)


def run_favourites_migration(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    return favourites_migration(Tables(spark, base).employee, path or fresh_dir(spark, "favourites"))


def run_holiday_observance(spark: SparkSession, base: str, site: int | None = None, employee_id: int | None = None,
                           week_end_date: str | None = None, observed_only: bool = False) -> DataFrame:
    t = Tables(spark, base)
    return holiday_observance(t.employee, t.roster_week, t.public_holiday, site, employee_id, week_end_date, observed_only)


def run_leave_release_detail(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return leave_release_detail(t.employee, t.roster_week)

"""Finding staff by name, and the holiday calendar with its Monday substitutes."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import null_or_zero
from larder.plans.common import conform, fresh_dir
from larder.sources.tables import Tables

STAFF_DIRECTORY_COLUMNS = (
    "employee_id long, person_id long, name string, is_active boolean, is_manager boolean, home_site_id long"
)
GRAM = 3


def _grams(text: Column) -> Column:
    """The distinct runs of ``GRAM`` characters in a text, none for a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1)))
    grams = F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(GRAM))))
    return F.filter(grams, lambda g: F.length(g) == GRAM)


def name_index(employee: DataFrame, path: str) -> DataFrame:
    """An index of names for ``staff_directory``, written to the new folder ``path``.

    One row per run of three characters, lower-cased, and person; sorted by characters, so
    that a search reads only the parts of the files that have its own."""
    names = employee.filter("person_id is not null").select("person_id", F.explode(_grams(F.lower("name"))).alias("gram")).distinct()
    names.repartitionByRange("gram").sortWithinPartitions("gram").write.parquet(path)
    return employee.sparkSession.read.schema(names.schema).parquet(path)


def search_grams(search: str) -> list[str]:
    """The runs of three characters that any match of ``search`` has.

    Runs with other than ASCII characters are left out, since engines lower-case them differently."""
    parts = re.split("[%_]", search.lower())
    return sorted({g for p in parts for i in range(len(p) - GRAM + 1) if (g := p[i : i + GRAM]).isascii()})


def staff_directory(employee: DataFrame, search: str | None = None, index: DataFrame | None = None) -> DataFrame:
    """Every employment of every person, or of those whose name on any of them contains ``search``.

    Case does not matter; ``%`` stands for any text and ``_`` for any one character. With an
    ``index`` of the same employees, only persons whose names have all of the search's
    three-character runs are looked at."""
    staff = employee.filter("person_id is not null")
    if search is not None:
        named = staff
        if index is not None and (grams := search_grams(search)):
            found = index.filter(F.col("gram").isin(grams)).groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
            named = staff.join(found.filter(F.col("n") == len(grams)), "person_id", "left_semi")
        pattern = "%" + search.replace("\\", "\\\\") + "%"
        staff = staff.join(named.filter(F.col("name").ilike(pattern)).select("person_id"), "person_id", "left_semi")
    return conform(staff, STAFF_DIRECTORY_COLUMNS)


MONDAYISE_HOLIDAYS_COLUMNS = (
    "holiday_id long, name string, holiday_date date, country_code string, is_mondayisable boolean, "
    "mondayised_from_id long, is_new boolean"
)


def monday_substitutes(holiday: DataFrame) -> DataFrame:
    """The rows missing from the calendar: the Monday after each movable holiday on a weekend.

    New ids follow the highest one in use, in the order of the holidays they stand for."""
    original = null_or_zero("mondayised_from_id")
    weekend = F.dayofweek("holiday_date").isin(1, 7)
    have = holiday.filter(~original).select(F.col("mondayised_from_id").alias("holiday_id"))
    due = holiday.filter(original & F.col("is_mondayisable") & weekend).join(have, "holiday_id", "left_anti")
    last = holiday.agg(F.greatest(F.max("holiday_id"), F.max("mondayised_from_id")).alias("last"))
    # The calendar is a few hundred rows at most; its missing substitutes are numbered as one list.
    listed = due.agg(F.sort_array(F.collect_list(F.struct("holiday_id", "name", "holiday_date", "country_code"))).alias("due"))
    rows = listed.crossJoin(last).select("last", F.posexplode("due").alias("nth", "h"))
    return rows.select(
        (F.col("last") + F.col("nth") + 1).alias("holiday_id"), "h.name", F.next_day("h.holiday_date", "Mon").alias("holiday_date"),
        "h.country_code", F.lit(False).alias("is_mondayisable"), F.col("h.holiday_id").alias("mondayised_from_id"))


def mondayise_holidays(holiday: DataFrame, path: str) -> DataFrame:
    """Complete the calendar, write it to the new folder ``path`` and return it as read back.

    Stored rows stay as they are, and a holiday that has a substitute gets no other, so the
    completed calendar gains nothing in a second run. Holidays may share a Monday."""
    whole = holiday.withColumn("is_new", F.lit(False)).unionByName(monday_substitutes(holiday).withColumn("is_new", F.lit(True)))
    out = conform(whole, MONDAYISE_HOLIDAYS_COLUMNS)
    out.write.parquet(path)
    return holiday.sparkSession.read.schema(out.schema).parquet(path)


def run_staff_directory(spark: SparkSession, base: str, search: str | None = None) -> DataFrame:
    return staff_directory(Tables(spark, base).employee, search)


def run_mondayise_holidays(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    return mondayise_holidays(Tables(spark, base).public_holiday, path or fresh_dir(spark, "holidays"))

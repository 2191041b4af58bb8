"""Channel reports and the quarter-hour projection against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from larder.operators import forecast


def test_projection_has_96_slots_per_group(spark, sf0001):
    df = forecast.run_quarter_hour_projection(spark, sf0001)
    n = df.groupBy("site_id", "business_date", "pod").count()
    assert n.filter(F.col("count") != 96).count() == 0

"""Keep people's favourite reports current from a stream of star presses.

A press adds its report to the person's favourites or removes it if it is there, so only
whether a report was pressed an odd number of times matters. The stream keeps that count
per report and person; it does not depend on the order or the batches of the presses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.common import conform
from larder.streaming.sink import latest, versioned_writer

PAIR = ["report_id", "person_id"]
FAVOURITES_COLUMNS = "report_id long, person_id long, presses long"


def press_counts(presses: DataFrame) -> DataFrame:
    """How often each person pressed each report's star. Presses without either are skipped."""
    known = (F.coalesce(F.col("person_id"), F.lit(0)) != 0) & F.col("report_id").isNotNull()
    return presses.filter(known).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("presses"))


def current_favourites(spark: SparkSession, out_dir: str) -> DataFrame:
    """The favourites after the last complete batch."""
    return conform(latest(spark, f"{out_dir}/presses", PAIR).filter("presses % 2 = 1"), FAVOURITES_COLUMNS)


def apply_favourite_toggles(presses: DataFrame, out_dir: str) -> DataFrame:
    """Take in all presses now in the stream (report_id, person_id) and return the favourites.

    ``out_dir`` holds the checkpoint and the counts; each batch adds the pairs that it
    touched. Run again with the same folder to go on after a stop: no press is lost or
    counted twice."""
    query = (presses.transform(press_counts).writeStream.outputMode("update").foreachBatch(versioned_writer(f"{out_dir}/presses"))
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_favourites(presses.sparkSession, out_dir)

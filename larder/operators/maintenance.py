"""Settling pending transfers by their receivers' decisions.

Plain Parquet tables take no UPDATE, so the change returns a new DataFrame and is written
to a new location. Applied to its own output it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import local_time, transfer_tax_rate
from larder.operators.transfers import line_net_sum, transfers
from larder.plans.common import conform, fresh_dir
from larder.sources.tables import Tables


def apply_transfer_decisions(movement: DataFrame, decisions: DataFrame, site: DataFrame) -> DataFrame:
    """Apply receiver decisions to pending transfers.

    ``decisions``: decision_id, movement_id, site_id (the deciding site), decision
    ('approve' or 'decline' in any case, perhaps padded), decided_by, decided_by_name,
    decided_at. Only the receiving site may decide, only pending transfers change, and
    the earliest valid decision wins, on a tie the lowest id. Approval sets the movement
    date (the local approval day), approver, time and the header amounts from the lines
    with the receiver's tax rate; it is final. Declining removes the transfer with its
    lines. Other movements, and transfers without a status, pass through unchanged.
    """
    pending = transfers(movement).filter(~F.col("is_approved")).select("movement_id", "site_id")
    valid = decisions.withColumn("decision", F.lower(F.trim("decision"))).filter(
        F.col("decision").isin("approve", "decline")).join(pending, ["movement_id", "site_id"], "left_semi")
    first = valid.groupBy("movement_id").agg(F.min(
        F.struct("decided_at", "decision_id", "decision", "decided_by", "decided_by_name")).alias("d"))
    rate = site.select("site_id", transfer_tax_rate("country_code").alias("_rate"))
    m = movement.join(first, "movement_id", "left").join(rate, "site_id", "left")
    approve = F.col("d.decision") == "approve"
    net = line_net_sum()
    tax = F.round(net * F.coalesce(F.col("_rate"), transfer_tax_rate(F.lit(None).cast("string"))), 4)
    changes = {
        "is_approved": F.when(approve, F.lit(True)).otherwise(F.col("is_approved")),
        "approved_by": F.when(approve, F.col("d.decided_by")).otherwise(F.col("approved_by")),
        "approved_by_name": F.when(approve, F.col("d.decided_by_name")).otherwise(F.col("approved_by_name")),
        "approved_at": F.when(approve, F.col("d.decided_at")).otherwise(F.col("approved_at")),
        "movement_date": F.when(approve, F.to_date(local_time("d.decided_at"))).otherwise(F.col("movement_date")),
        "net_amount": F.when(approve, net).otherwise(F.col("net_amount")),
        "tax_amount": F.when(approve, tax).otherwise(F.col("tax_amount")),
        "gross_amount": F.when(approve, net + tax).otherwise(F.col("gross_amount")),
    }
    kept = m.filter(F.col("d").isNull() | approve)
    return kept.select(*[changes[c].cast(movement.schema[c].dataType).alias(c) if c in changes else F.col(c)
                         for c in movement.columns])


TRANSFER_DECISIONS_APPLY_COLUMNS = (
    "movement_id long, site_id long, from_site_id long, movement_date date, is_approved boolean, approved_by long, "
    "approved_by_name string, approved_at timestamp_ntz, net_amount decimal(38,4), tax_amount decimal(38,4), "
    "gross_amount decimal(38,4)"
)


def transfer_decisions_apply(movement: DataFrame, decisions: DataFrame, site: DataFrame, path: str) -> DataFrame:
    """Settle pending transfers by their receivers' decisions and write the transfers that remain.

    The table in the new folder ``path`` holds them with their lines; the headers are returned."""
    settled = apply_transfer_decisions(transfers(movement), decisions, site)
    settled.write.parquet(path)
    return conform(movement.sparkSession.read.schema(settled.schema).parquet(path), TRANSFER_DECISIONS_APPLY_COLUMNS)


def run_transfer_decisions_apply(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return transfer_decisions_apply(t.stock_movement, t.transfer_decision, t.site, path or fresh_dir(spark, "transfers"))

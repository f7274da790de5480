"""Customer-health snapshots: monthly summary and latest state per account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS


def health_monthly(health: DataFrame) -> DataFrame:
    """Per snapshot month: mean score, High-risk snapshots and all snapshots."""
    return (health.groupBy("snapshot_month")
            .agg(F.avg("health_score").alias("avg_health_score"),
                 F.count_if(F.col("renewal_risk") == "High").alias("high_risk_accounts"),
                 F.count(F.lit(1)).alias("scored_accounts"))
            .orderBy("snapshot_month"))


def latest_health(health: DataFrame, month: date = DEFAULTS.health_month) -> DataFrame:
    """Each account's latest snapshot with snapshot_month <= month; ties to the highest id."""
    payload = F.struct("snapshot_month", "health_score", "renewal_risk", "open_tickets", "csm_user_id", "snapshot_id")
    agg = (health.filter(F.col("snapshot_month") <= F.lit(month))
           .groupBy("account_id")
           .agg(F.max_by(payload, F.struct("snapshot_month", "snapshot_id")).alias("h")))
    return agg.select("account_id", F.col("h.snapshot_month").alias("latest_health_month"), "h.health_score",
                      "h.renewal_risk", "h.open_tickets", "h.csm_user_id", "h.snapshot_id")

"""Account 360: one risk row per account billing on the cut-off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS

A360_COLUMNS = [
    "account_id", "account_name", "domain", "region", "segment", "industry", "parent_account_id",
    "parent_account_name", "root_account_id", "root_account_name", "hierarchy_depth", "arr_usd",
    "next_contract_event_date", "days_to_contract_event", "jan_feb_monthly_events", "apr_jun_monthly_events",
    "usage_ratio_post_vs_pre", "apr_jun_monthly_users", "latest_health_month", "health_score", "renewal_risk",
    "open_tickets", "csm_user_id", "targeted_reengagement_candidate",
]


def reengagement_flag(ratio: float = DEFAULTS.reengagement_ratio,
                      risks: Sequence[str] = DEFAULTS.reengagement_risks,
                      days: int = DEFAULTS.reengagement_days):
    """Usage fell below `ratio`, risk in `risks`, contract event within `days`; NULL means no."""
    cond = ((F.col("jan_feb_monthly_events") > 0) & (F.col("usage_ratio_post_vs_pre") < ratio)
            & F.col("renewal_risk").isin(list(risks)) & (F.col("days_to_contract_event") <= days))
    return F.coalesce(cond, F.lit(False))


def account_360(dim: DataFrame, arr: DataFrame, run_rate: DataFrame, health: DataFrame,
                ratio: float = DEFAULTS.reengagement_ratio, risks: Sequence[str] = DEFAULTS.reengagement_risks,
                days: int = DEFAULTS.reengagement_days) -> DataFrame:
    """Billing accounts (inner join to ARR) with usage trend and latest health left-joined."""
    j = (arr.join(dim, "account_id")
         .join(run_rate, "account_id", "left")
         .join(health, "account_id", "left"))
    return j.withColumn("targeted_reengagement_candidate", reengagement_flag(ratio, risks, days)).select(*A360_COLUMNS)


def reengagement_candidates(a360: DataFrame, ratio: float = DEFAULTS.reengagement_ratio,
                            risks: Sequence[str] = DEFAULTS.reengagement_risks,
                            days: int = DEFAULTS.reengagement_days) -> DataFrame:
    """Accounts flagged for re-engagement, highest ARR first."""
    return (a360.filter(reengagement_flag(ratio, risks, days))
            .select("account_id", "account_name", "region", "segment", "arr_usd", "jan_feb_monthly_events",
                    "apr_jun_monthly_events", "usage_ratio_post_vs_pre", "health_score", "renewal_risk",
                    "days_to_contract_event", "next_contract_event_date")
            .orderBy(F.col("arr_usd").desc(), "account_id"))

"""Data-quality audits: each rule counts one known source defect.

Audits measure and never fail a build. Rules that read the same table share
one aggregate (a single scan), and the report is their union with a fixed
severity ranking, handling note and owner.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.functions import clean_text, utc_date

SEVERITY_RANK = {"HIGH": 4, "MEDIUM": 3, "LOW": 2}

# issue -> (severity, how the warehouse treats it, who should fix it)
RULES = {
    "nonpositive_amount": ("HIGH", "kept, flagged invalid; excluded from bookings and pipeline value", "Sales operations"),
    "close_before_create": ("HIGH", "close date repaired from the first closing move where one exists", "Sales operations"),
    "replaced_terms": ("HIGH", "terms clipped at their successor's start", "Billing"),
    "future_active_successors": ("MEDIUM", "not active until their start date; status ignored", "Billing"),
    "duplicate_events": ("MEDIUM", "first received delivery kept per event id", "Data engineering"),
    "future_events": ("HIGH", "flagged and excluded from usage metrics", "Data engineering"),
    "duplicate_snapshots": ("MEDIUM", "first received snapshot kept per id", "Customer success operations"),
    "rate_limits": ("MEDIUM", "retried; only the retried response is loaded", "Data engineering"),
    "missing_region": ("LOW", "kept as NULL", "Sales operations"),
    "missing_segment": ("LOW", "kept as NULL", "Sales operations"),
    "shared_domains": ("MEDIUM", "kept as separate accounts, never merged by domain", "Sales operations"),
    "missing_history": ("LOW", "stage falls back to the CRM stage or Discovery", "Sales operations"),
    "future_transitions": ("MEDIUM", "ignored for stage as of the cut-off", "Sales operations"),
    "currency_mismatch": ("MEDIUM", "converted in the deal's own currency", "Sales operations"),
    "health_coverage": ("LOW", "months without a snapshot stay absent", "Customer success operations"),
}


def _row(df: DataFrame, issue: str, count_col) -> DataFrame:
    return df.agg(count_col.cast("bigint").alias("affected_rows")).select(
        F.lit(issue).alias("issue"), F.lit(RULES[issue][0]).alias("severity"), "affected_rows")


def audit_nonpositive_amount(raw_opps: DataFrame) -> DataFrame:
    return _row(raw_opps, "nonpositive_amount", F.count_if(F.col("amount") <= 0))


def audit_close_before_create(raw_opps: DataFrame) -> DataFrame:
    return _row(raw_opps, "close_before_create", F.count_if(F.col("close_date") < F.col("created_date")))


def audit_replaced_terms(raw_subs: DataFrame) -> DataFrame:
    link = clean_text("replaced_by_subscription_id")
    return _row(raw_subs, "replaced_terms", F.count_if(link.isNotNull() & (F.length(link) > 0)))


def audit_future_active_successors(subs: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Active terms starting after the cut-off that some other term names as successor."""
    links = subs.filter(F.col("replaced_by_subscription_id").isNotNull()).select(
        F.col("replaced_by_subscription_id").alias("subscription_id"), F.col("subscription_id").alias("_by"))
    cand = subs.filter((F.col("status") == "Active") & (F.col("term_start_date") > F.lit(as_of)))
    named = cand.alias("c").join(links.alias("l"), (F.col("c.subscription_id") == F.col("l.subscription_id"))
                                 & (F.col("l._by") != F.col("c.subscription_id")), "left_semi")
    return _row(named, "future_active_successors", F.count(F.lit(1)))


def audit_duplicate_events(raw_events: DataFrame) -> DataFrame:
    return _row(raw_events, "duplicate_events", F.count(F.lit(1)) - F.countDistinct("event_id"))


def audit_future_events(raw_events: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    fut = raw_events.filter(utc_date("event_ts") > F.lit(as_of))
    return _row(fut, "future_events", F.countDistinct("event_id"))


def audit_duplicate_snapshots(items: DataFrame) -> DataFrame:
    rep = (items.filter(F.col("snapshot_id").isNotNull())
           .groupBy("snapshot_id").count().filter(F.col("count") > 1))
    return _row(rep, "duplicate_snapshots", F.count(F.lit(1)))


def audit_rate_limits(chain: DataFrame) -> DataFrame:
    return _row(chain, "rate_limits", F.count_if(F.col("status") == 429))


def audit_missing_region(accounts: DataFrame) -> DataFrame:
    return _row(accounts, "missing_region", F.count_if(F.col("region").isNull()))


def audit_missing_segment(accounts: DataFrame) -> DataFrame:
    return _row(accounts, "missing_segment", F.count_if(F.col("segment").isNull()))


def audit_shared_domains(raw_accounts: DataFrame) -> DataFrame:
    groups = raw_accounts.groupBy(F.lower(clean_text("domain")).alias("d")).count().filter(F.col("count") > 1)
    return _row(groups, "shared_domains", F.coalesce(F.sum("count"), F.lit(0)))


def audit_missing_history(opps: DataFrame, history: DataFrame) -> DataFrame:
    lone = opps.join(history.select("opportunity_id"), "opportunity_id", "left_anti")
    return _row(lone, "missing_history", F.count(F.lit(1)))


def audit_future_transitions(history: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    return _row(history, "future_transitions", F.count_if(utc_date("changed_at") > F.lit(as_of)))


def audit_currency_mismatch(opps: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Deals in another currency than their account is billed in; a blank billing currency differs, a NULL does not."""
    billed = raw_accounts.select(clean_text("account_id").alias("account_id"), clean_text("billing_currency").alias("billing_currency"))
    j = opps.select("account_id", "currency").join(billed, "account_id")
    return _row(j, "currency_mismatch", F.count_if(F.col("currency") != F.col("billing_currency")))


def audit_health_coverage(health: DataFrame, months: int = DEFAULTS.health_coverage_months) -> DataFrame:
    per = health.groupBy("account_id").agg(F.countDistinct("snapshot_month").alias("m")).filter(F.col("m") < months)
    return _row(per, "health_coverage", F.count(F.lit(1)))


def table_audits(df: DataFrame, counts: dict) -> DataFrame:
    """Several rules over one table from a single aggregate (one scan), one row per rule."""
    issues = list(counts)
    agg = df.agg(*[F.coalesce(counts[i], F.lit(0)).cast("bigint").alias(f"a{k}") for k, i in enumerate(issues)])
    triples = ", ".join(f"'{i}', '{RULES[i][0]}', a{k}" for k, i in enumerate(issues))
    return agg.selectExpr(f"stack({len(issues)}, {triples}) as (issue, severity, affected_rows)")


def audit_report(rules: list[DataFrame]) -> DataFrame:
    """Union of rule rows with rank, handling and owner; highest severity first."""
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    spark = out.sparkSession
    meta = spark.createDataFrame(
        [(k, SEVERITY_RANK[v[0]], v[1], v[2]) for k, v in RULES.items()],
        "issue string, severity_rank int, handling string, escalate string")
    return (out.join(F.broadcast(meta), "issue")
            .select("severity_rank", "severity", "issue", "affected_rows", "handling", "escalate")
            .orderBy(F.col("severity_rank").desc(), "issue"))

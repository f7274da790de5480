"""The records behind the data-quality audit's counts, for those who repair them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.functions import clean_text, utc_date
from revlens.sources.tables import RawTables


def _found(rows: DataFrame, record: str, rules: dict[str, Column]) -> DataFrame:
    """One row per record and rule that it breaks, from a single scan; each rule gives the rows it adds, or NULL."""
    hits = F.array_compact(F.array(*[F.when(n > 0, F.struct(F.lit(issue).alias("issue"), n.cast("bigint").alias("affected_rows")))
                                     for issue, n in rules.items()]))
    return rows.select(F.col(record).alias("record_id"), F.explode(hits).alias("hit")).select("hit.issue", "record_id", "hit.affected_rows")


def _is(condition: Column) -> Column:
    return F.when(condition, 1)


def audit_findings(raw: RawTables, chain: DataFrame, items: DataFrame, health: DataFrame, as_of: date = DEFAULTS.as_of,
                   months: int = DEFAULTS.health_coverage_months) -> DataFrame:
    """One row per rule and record, with what the record adds to the rule's count.

    `raw` gives the landed tables; ids stand as they are stored there, so that
    they can be found in the source system. A rule's rows sum to its count in the
    audit report.
    """
    def trimmed(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("*", *[clean_text(c).alias(f"_{c}") for c in columns])

    accounts = trimmed(raw.crm_accounts, "account_id", "billing_currency", "region", "segment")
    history = trimmed(raw.crm_opportunity_stage_history, "opportunity_id")
    deals = trimmed(raw.crm_opportunities, "opportunity_id", "account_id", "currency")
    billed = accounts.select("_account_id", "_billing_currency")
    terms = trimmed(raw.billing_subscriptions, "subscription_id", "replaced_by_subscription_id", "status")
    links = terms.where("_replaced_by_subscription_id != ''").select(
        F.col("_replaced_by_subscription_id").alias("_subscription_id"), F.col("_subscription_id").alias("_by"))
    successors = terms.where((F.col("_status") == "Active") & (F.col("term_start_date") > F.lit(as_of))).alias("t").join(
        links.alias("l"), (F.col("t._subscription_id") == F.col("l._subscription_id")) & (F.col("l._by") != F.col("t._subscription_id")), "left_semi")
    domains = raw.crm_accounts.withColumn("_domain", F.lower(clean_text("domain")))
    shared = domains.groupBy("_domain").count().where("count > 1").select(F.col("_domain").alias("_shared"))
    blank = {c: F.coalesce(F.col(f"_{c}") == "", F.lit(True)) for c in ("region", "segment")}
    events = raw.product_usage_events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"), F.max((utc_date("event_ts") > F.lit(as_of)).cast("int")).alias("future"))
    found = [
        _found(deals, "opportunity_id", {"nonpositive_amount": _is(F.col("amount") <= 0),
                                         "close_before_create": _is(F.col("close_date") < F.col("created_date"))}),
        _found(deals.join(history.select("_opportunity_id"), "_opportunity_id", "left_anti"), "opportunity_id", {"missing_history": F.lit(1)}),
        _found(deals.join(billed, "_account_id").where("_currency != _billing_currency"), "opportunity_id", {"currency_mismatch": F.lit(1)}),
        _found(terms, "subscription_id", {"replaced_terms": _is(F.col("_replaced_by_subscription_id") != "")}),
        _found(successors, "subscription_id", {"future_active_successors": F.lit(1)}),
        _found(accounts, "account_id", {"missing_region": _is(blank["region"]), "missing_segment": _is(blank["segment"])}),
        _found(domains.join(shared, F.col("_domain").eqNullSafe(F.col("_shared")), "left_semi"), "account_id", {"shared_domains": F.lit(1)}),
        _found(events, "event_id", {"duplicate_events": F.col("n") - 1, "future_events": F.col("future")}),
        _found(items.where("snapshot_id is not null").groupBy("snapshot_id").count(), "snapshot_id", {"duplicate_snapshots": _is(F.col("count") > 1)}),
        _found(chain, "request", {"rate_limits": _is(F.col("status") == 429)}),
        _found(history, "history_id", {"future_transitions": _is(utc_date("changed_at") > F.lit(as_of))}),
        _found(health.groupBy("account_id").agg(F.countDistinct("snapshot_month").alias("months")), "account_id",
               {"health_coverage": _is(F.col("months") < months)}),
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.groupBy("issue", "record_id").agg(F.sum("affected_rows").alias("affected_rows"))

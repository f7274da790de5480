"""One job per published report.

Each job takes a session and the folder of landed source tables, builds the
staged warehouse lazily and returns the report as a DataFrame in its
published schema. Parameters default to the reporting defaults.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import DEFAULTS, GROWTH_TYPES
from revlens.functions import conform
from revlens.operators import (account_view, checks, customers, deals, findings, funnel_flow, outlook, quality, reconciliation, renewals, revenue, staging,
                               teams, usage)
from revlens.operators import accounts as acct
from revlens.operators import fx as fxops
from revlens.operators import health as hl
from revlens.plans.schemas import SCHEMAS
from revlens.plans.warehouse import Warehouse
from revlens.sources import api_pages


def _out(name: str, df: DataFrame) -> DataFrame:
    return conform(df, SCHEMAS[name])


# ---------------------------------------------------------------- staging
def clean_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("clean_accounts", Warehouse(spark, tables_dir).accounts_clean)


def classify_accounts(spark: SparkSession, tables_dir: str, test_domains=DEFAULTS.test_domains,
                      match: str = "substring") -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("classify_accounts", staging.classify_accounts(w.accounts_clean, test_domains, match))


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("clean_users", Warehouse(spark, tables_dir).users)


def clean_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("clean_opportunities", Warehouse(spark, tables_dir).opportunities)


def clean_stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("clean_stage_history", Warehouse(spark, tables_dir).history)


def clean_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("clean_subscriptions", Warehouse(spark, tables_dir).subscriptions)


def clean_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("clean_fx_rates", Warehouse(spark, tables_dir).fx)


def flag_future_events(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("flag_future_events", staging.flag_future_events(w.raw.product_usage_events, as_of))


def dedupe_events(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    return _out("dedupe_events", Warehouse(spark, tables_dir, as_of).events)


def read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("read_event_log", Warehouse(spark, tables_dir).raw.product_usage_events)


def resolve_cursor_chain(spark: SparkSession, tables_dir: str, max_requests: int = DEFAULTS.max_requests) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("resolve_cursor_chain", api_pages.resolve_cursor_chain(w.raw.cs_health_pages, max_requests))


def flatten_health_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("flatten_health_pages", Warehouse(spark, tables_dir).health_items)


def dedupe_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("dedupe_health", Warehouse(spark, tables_dir).health)


# ---------------------------------------------------------------- revenue
def effective_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("effective_terms", Warehouse(spark, tables_dir).terms)


def month_end_spine(spark: SparkSession, tables_dir: str, start: date = DEFAULTS.spine_start,
                    as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("month_end_spine", revenue.month_end_spine(spark, w.fx, start, as_of))


def arr_account_monthly(spark: SparkSession, tables_dir: str, start: date = DEFAULTS.spine_start,
                        as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("arr_account_monthly", revenue.arr_account_monthly(w.terms, w.fx, start, as_of))


def arr_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("arr_trend", revenue.arr_trend(revenue.arr_account_monthly(w.terms, w.fx)))


def active_arr(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("active_arr", revenue.active_arr(w.terms, w.fx, as_of))


def account_arr(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    return _out("account_arr", Warehouse(spark, tables_dir, as_of).account_arr)


def renewal_calendar(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    risk = hl.latest_health(w.health, as_of.replace(day=1))
    return _out("renewal_calendar", renewals.renewal_calendar(w.terms, w.fx, risk, as_of))


def arr_cohort_retention(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("arr_cohort_retention", renewals.arr_cohort_retention(w.terms, w.fx, as_of))


def arr_reconciliation(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("arr_reconciliation", reconciliation.arr_reconciliation(w.terms, w.fx, as_of))


def customer_definition_impact(spark: SparkSession, tables_dir: str, periods=DEFAULTS.periods) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    boundary = revenue.boundary_arr(w.terms, w.fx, periods)
    return _out("customer_definition_impact", customers.customer_definition_impact(
        boundary, w.hierarchy, customers.connected_companies(w.accounts_clean)))


def reengagement_backtest(spark: SparkSession, tables_dir: str, first: date = DEFAULTS.backtest_months[0],
                          last: date = DEFAULTS.backtest_months[1]) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("reengagement_backtest", outlook.reengagement_backtest(
        w.terms, w.fx, w.usage_monthly, w.health, revenue.month_ends(first, last)))


def arr_stale_rate_fallback(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("arr_stale_rate_fallback", revenue.arr_stale_rate_fallback(w.terms, w.fx, as_of))


def boundary_arr(spark: SparkSession, tables_dir: str, periods=DEFAULTS.periods) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("boundary_arr", revenue.boundary_arr(w.terms, w.fx, periods))


def classify_arr_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("classify_arr_movement", Warehouse(spark, tables_dir).movement)


def arr_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("arr_bridge", revenue.arr_bridge(Warehouse(spark, tables_dir).movement))


def arr_bridge_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("arr_bridge_by_segment", revenue.arr_bridge_by_segment(w.movement, w.accounts_clean))


def retention_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("retention_rates", revenue.retention_rates(Warehouse(spark, tables_dir).movement))


def arr_reactivation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("arr_reactivation_split", revenue.arr_reactivation_split(w.movement, w.terms))


def latest_fx_rates(spark: SparkSession, tables_dir: str, on: date = DEFAULTS.as_of) -> DataFrame:
    return _out("latest_fx_rates", fxops.latest_fx_rates(Warehouse(spark, tables_dir).fx, on))


# ---------------------------------------------------------------- deals and funnel
def first_close_transition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("first_close_transition", deals.first_close_transition(Warehouse(spark, tables_dir).history))


def stage_asof(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("stage_asof", deals.stage_asof(w.opportunities, w.history, as_of))


def resolve_close_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("resolve_close_dates", deals.resolve_close_dates(w.opportunities, w.history))


def opportunity_amount_usd_asof(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("opportunity_amount_usd_asof", deals.opportunity_amount_usd_asof(w.opportunities, w.fx, as_of))


def opportunity_amount_usd_at_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("opportunity_amount_usd_at_close",
                deals.opportunity_amount_usd_at_close(w.opportunities, w.history, w.fx))


def enrich_opportunities(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    return _out("enrich_opportunities", Warehouse(spark, tables_dir, as_of).enriched)


def open_opportunities(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("open_opportunities", deals.open_opportunities(w.enriched, as_of))


def bookings_won(spark: SparkSession, tables_dir: str, start: date = DEFAULTS.bookings_window[0],
                 end: date = DEFAULTS.bookings_window[1]) -> DataFrame:
    return _out("bookings_won", deals.bookings_won(Warehouse(spark, tables_dir).enriched, start, end))


def win_rate(spark: SparkSession, tables_dir: str, start: date = DEFAULTS.win_rate_window[0],
             end: date = DEFAULTS.win_rate_window[1]) -> DataFrame:
    return _out("win_rate", deals.win_rate(Warehouse(spark, tables_dir).deal_states, start, end))


def open_deal_value(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    return _out("open_deal_value", Warehouse(spark, tables_dir, as_of).open_value)


def open_deals_by_stage(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("open_deals_by_stage", deals.open_deals_by_stage(w.enriched, as_of))


def headline_metrics(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    return _out("headline_metrics", Warehouse(spark, tables_dir, as_of).headline)


def sales_cycle_days(spark: SparkSession, tables_dir: str, start: date = DEFAULTS.win_rate_window[0],
                     end: date = DEFAULTS.win_rate_window[1]) -> DataFrame:
    return _out("sales_cycle_days", deals.sales_cycle_days(Warehouse(spark, tables_dir).deal_states, start, end))


def stage_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    growth = w.deal_states.filter(F.coalesce("is_commercial_account", F.lit(False))
                               & F.col("opportunity_type").isin(list(GROWTH_TYPES)))
    return _out("stage_conversion_rates", deals.stage_conversion_rates(growth, w.history))


def bookings_coverage(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return deals.bookings_coverage(w.open_value, w.raw.bookings_targets, as_of)


# ---------------------------------------------------------------- accounts
def account_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("account_hierarchy", Warehouse(spark, tables_dir).hierarchy)


def dim_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("dim_account", Warehouse(spark, tables_dir).dim_account)


def parent_child_arr(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("parent_child_arr", acct.parent_child_arr(w.accounts_clean, w.account_arr))


def top_relationships(spark: SparkSession, tables_dir: str, k: int = DEFAULTS.top_k) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("top_relationships", acct.top_relationships(acct.parent_child_arr(w.accounts_clean, w.account_arr), k))


def family_arr_rollup(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("family_arr_rollup", acct.family_arr_rollup(w.accounts_clean, w.account_arr))


def latest_health(spark: SparkSession, tables_dir: str, month: date = DEFAULTS.health_month) -> DataFrame:
    return _out("latest_health", hl.latest_health(Warehouse(spark, tables_dir).health, month))


def health_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("health_monthly", hl.health_monthly(Warehouse(spark, tables_dir).health))


def account_360(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of, published: str | None = None) -> DataFrame:
    return _out("account_360", Warehouse(spark, tables_dir, as_of, published=published).account_360)


def reengagement_candidates(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    w = Warehouse(spark, tables_dir, published=published)
    return _out("reengagement_candidates", account_view.reengagement_candidates(w.account_360))


def pipeline_velocity(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    stays = funnel_flow.stage_stays(w.deal_states, w.history, as_of)
    return _out("pipeline_velocity", funnel_flow.pipeline_velocity(stays, w.accounts_clean))


def open_deals_bridge(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("open_deals_bridge", funnel_flow.open_deals_bridge(w.deal_states, w.fx, as_of))


def crm_billing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return _out("crm_billing_reconciliation", reconciliation.crm_billing_reconciliation(w.opportunities, w.subscriptions))


def sales_team_scorecard(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of,
                         bookings_window: tuple[date, date] = DEFAULTS.bookings_window,
                         win_rate_window: tuple[date, date] = DEFAULTS.win_rate_window) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    results = deals.owner_results(w.enriched, as_of, bookings_window, win_rate_window)
    return _out("sales_team_scorecard", teams.sales_team_scorecard(w.users, results))


# ---------------------------------------------------------------- usage
# With `published`, the output folder of a warehouse build, these read its events and only the dates they need.
def usage_account_monthly(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return _out("usage_account_monthly", Warehouse(spark, tables_dir, published=published).usage_monthly)


def engagement_daily(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return _out("engagement_daily", Warehouse(spark, tables_dir, published=published).daily)


def engagement_daily_approx(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    w = Warehouse(spark, tables_dir, published=published)
    return _out("engagement_daily_approx", usage.engagement_daily_approx(w.current_events))


def usage_run_rate(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return _out("usage_run_rate", Warehouse(spark, tables_dir, published=published).run_rate)


def capture_loss(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return _out("capture_loss", usage.capture_loss(Warehouse(spark, tables_dir, published=published).daily))


def incident_loss_by_group(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    w = Warehouse(spark, tables_dir, published=published)
    return _out("incident_loss_by_group", usage.incident_loss_by_group(w.current_events, w.accounts_clean))


# ---------------------------------------------------------------- audits
def _audits(w: Warehouse) -> dict:
    r = w.raw
    return {
        "audit_nonpositive_amount": lambda: quality.audit_nonpositive_amount(r.crm_opportunities),
        "audit_close_before_create": lambda: quality.audit_close_before_create(r.crm_opportunities),
        "audit_replaced_terms": lambda: quality.audit_replaced_terms(r.billing_subscriptions),
        "audit_future_active_successors": lambda: quality.audit_future_active_successors(w.subscriptions, w.as_of),
        "audit_duplicate_events": lambda: quality.audit_duplicate_events(r.product_usage_events),
        "audit_future_events": lambda: quality.audit_future_events(r.product_usage_events, w.as_of),
        "audit_duplicate_snapshots": lambda: quality.audit_duplicate_snapshots(w.health_items),
        "audit_rate_limits": lambda: quality.audit_rate_limits(w.chain),
        "audit_missing_region": lambda: quality.audit_missing_region(w.accounts_clean),
        "audit_missing_segment": lambda: quality.audit_missing_segment(w.accounts_clean),
        "audit_shared_domains": lambda: quality.audit_shared_domains(r.crm_accounts),
        "audit_missing_history": lambda: quality.audit_missing_history(w.opportunities, w.history),
        "audit_future_transitions": lambda: quality.audit_future_transitions(w.history, w.as_of),
        "audit_currency_mismatch": lambda: quality.audit_currency_mismatch(w.opportunities, r.crm_accounts),
        "audit_health_coverage": lambda: quality.audit_health_coverage(w.health),
    }


def _audit(name: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out(name, _audits(Warehouse(spark, tables_dir))[name]())


def audit_nonpositive_amount(spark, tables_dir):
    return _audit("audit_nonpositive_amount", spark, tables_dir)


def audit_close_before_create(spark, tables_dir):
    return _audit("audit_close_before_create", spark, tables_dir)


def audit_replaced_terms(spark, tables_dir):
    return _audit("audit_replaced_terms", spark, tables_dir)


def audit_future_active_successors(spark, tables_dir):
    return _audit("audit_future_active_successors", spark, tables_dir)


def audit_duplicate_events(spark, tables_dir):
    return _audit("audit_duplicate_events", spark, tables_dir)


def audit_future_events(spark, tables_dir):
    return _audit("audit_future_events", spark, tables_dir)


def audit_duplicate_snapshots(spark, tables_dir):
    return _audit("audit_duplicate_snapshots", spark, tables_dir)


def audit_rate_limits(spark, tables_dir):
    return _audit("audit_rate_limits", spark, tables_dir)


def audit_missing_region(spark, tables_dir):
    return _audit("audit_missing_region", spark, tables_dir)


def audit_missing_segment(spark, tables_dir):
    return _audit("audit_missing_segment", spark, tables_dir)


def audit_shared_domains(spark, tables_dir):
    return _audit("audit_shared_domains", spark, tables_dir)


def audit_missing_history(spark, tables_dir):
    return _audit("audit_missing_history", spark, tables_dir)


def audit_future_transitions(spark, tables_dir):
    return _audit("audit_future_transitions", spark, tables_dir)


def audit_currency_mismatch(spark, tables_dir):
    return _audit("audit_currency_mismatch", spark, tables_dir)


def audit_health_coverage(spark, tables_dir):
    return _audit("audit_health_coverage", spark, tables_dir)


def audit_report_from(w: Warehouse) -> DataFrame:
    """All fifteen rules; rules over the same raw table share one scan of it."""
    r = w.raw
    shared = {
        "audit_nonpositive_amount", "audit_close_before_create", "audit_duplicate_events", "audit_future_events",
        "audit_missing_region", "audit_missing_segment",
    }
    future = F.to_date("event_ts") > F.lit(w.as_of)
    rows = [
        quality.table_audits(r.crm_opportunities, {
            "nonpositive_amount": F.count_if(F.col("amount") <= 0),
            "close_before_create": F.count_if(F.col("close_date") < F.col("created_date"))}),
        quality.table_audits(r.product_usage_events, {
            "duplicate_events": F.count(F.lit(1)) - F.countDistinct("event_id"),
            "future_events": F.countDistinct(F.when(future, F.col("event_id")))}),
        quality.table_audits(w.accounts_clean, {
            "missing_region": F.count_if(F.col("region").isNull()),
            "missing_segment": F.count_if(F.col("segment").isNull())}),
    ]
    rows += [f() for name, f in _audits(w).items() if name not in shared]
    return quality.audit_report(rows)


def audit_findings(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    w = Warehouse(spark, tables_dir, as_of)
    return _out("audit_findings", findings.audit_findings(w.raw, w.chain, w.health_items, w.health, as_of))


def audit_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    return _out("audit_report", audit_report_from(Warehouse(spark, tables_dir, as_of)))


# ---------------------------------------------------------------- table contracts
def _per_table(w: Warehouse) -> list:
    """(table, {check name: violation expression}) for every check that reads one staged table."""
    def won_bad():
        st = F.col("stage_name")
        return F.count_if(F.col("is_won") & (~F.col("is_closed") | (st != "5-Closed Won") | st.isNull()))

    def lost_bad():
        st = F.col("stage_name")
        return F.count_if(F.col("is_closed") & ~F.col("is_won") & ((st != "6-Closed Lost") | st.isNull()))

    late = F.count_if(~F.col("is_future_event") & (F.to_date("event_ts") > F.lit(w.as_of)))
    return [
        (w.accounts_clean, {"accounts_key_not_null": checks.blank_count("account_id"),
                            "accounts_unique_key": checks.surplus_count(["account_id"])}),
        (w.users, {"users_key_not_null": checks.blank_count("user_id"),
                   "users_unique_key": checks.surplus_count(["user_id"])}),
        (w.opportunities, {"opportunities_key_not_null": checks.blank_count("opportunity_id"),
                           "opportunities_unique_key": checks.surplus_count(["opportunity_id"]),
                           "closed_won_flag_stage_consistency": won_bad(),
                           "closed_lost_flag_stage_consistency": lost_bad()}),
        (w.subscriptions, {"subscriptions_key_not_null": checks.blank_count("subscription_id"),
                           "subscriptions_unique_key": checks.surplus_count(["subscription_id"]),
                           "subscription_positive_arr": F.count_if(F.col("arr") <= 0)}),
        (w.history, {"history_key_not_null": checks.blank_count("history_id"),
                     "stage_history_unique_key": checks.surplus_count(["history_id"])}),
        (w.fx, {"fx_unique_key": checks.surplus_count(["rate_date", "currency"])}),
        (w.events, {"usage_event_key_not_null": checks.blank_count("event_id"),
                    "usage_deduped_event_key": checks.surplus_count(["event_id"]),
                    "curated_usage_respects_asof": late}),
        (w.health, {"cs_snapshot_key_not_null": checks.blank_count("snapshot_id"),
                    "cs_deduped_snapshot_key": checks.surplus_count(["snapshot_id"])}),
        (w.terms, {"subscription_valid_effective_interval":
                   F.count_if(F.col("effective_end_date") <= F.col("term_start_date"))}),
    ]


def _checks_named(w: Warehouse, names: list[str]) -> list:
    out = []
    for df, exprs in _per_table(w):
        chosen = {n: e for n, e in exprs.items() if n in names}
        if chosen:
            out.append(checks.table_checks(df, chosen))
    return out


NOT_BLANK = ["accounts_key_not_null", "users_key_not_null", "opportunities_key_not_null", "subscriptions_key_not_null",
             "history_key_not_null", "usage_event_key_not_null", "cs_snapshot_key_not_null"]
UNIQUE = ["accounts_unique_key", "users_unique_key", "opportunities_unique_key", "subscriptions_unique_key",
          "stage_history_unique_key", "fx_unique_key", "usage_deduped_event_key", "cs_deduped_snapshot_key"]


def _not_blank(w: Warehouse) -> list:
    return _checks_named(w, NOT_BLANK)


def _unique(w: Warehouse) -> list:
    return _checks_named(w, UNIQUE)


def _foreign(w: Warehouse) -> list:
    a = w.accounts_clean
    return [
        checks.check_foreign_key(w.opportunities, "account_id", a, "account_id", "opportunity_account_fk"),
        checks.check_foreign_key(w.subscriptions, "account_id", a, "account_id", "subscription_account_fk"),
        checks.check_foreign_key(w.history, "opportunity_id", w.opportunities, "opportunity_id", "history_opportunity_fk"),
        checks.check_foreign_key(w.events, "account_id", a, "account_id", "usage_account_fk"),
        checks.check_foreign_key(w.health, "account_id", a, "account_id", "cs_account_fk"),
        checks.check_foreign_key(w.health, "csm_user_id", w.users, "user_id", "cs_csm_fk"),
        checks.check_foreign_key(w.subscriptions, "replaced_by_subscription_id", w.subscriptions, "subscription_id",
                                 "replacement_fk", nullable=True),
    ]


def _derived_ranges(w: Warehouse) -> list:
    monthly = revenue.arr_account_monthly(w.terms, w.fx)
    return [
        checks.check_value_range(monthly, F.col("arr_usd") < 0, "arr_snapshot_nonnegative"),
        checks.check_value_range(w.active_arr, ~F.coalesce(F.round("active_arr_usd", 2) > 0, F.lit(False)),
                                 "headline_active_arr_positive"),
    ]


def _value_range(w: Warehouse) -> list:
    return _checks_named(w, ["subscription_positive_arr"]) + _derived_ranges(w)


def _outcome(w: Warehouse) -> list:
    return _checks_named(w, ["closed_won_flag_stage_consistency", "closed_lost_flag_stage_consistency"])


def _reconciles(w: Warehouse) -> list:
    return [checks.check_reconciles(w.accounts_clean, w.hierarchy, w.active_arr, w.terms, w.as_of)]


def check_not_blank(spark, tables_dir):
    return _out("check_not_blank", checks._union(_not_blank(Warehouse(spark, tables_dir))))


def check_unique(spark, tables_dir):
    return _out("check_unique", checks._union(_unique(Warehouse(spark, tables_dir))))


def check_foreign_key(spark, tables_dir):
    return _out("check_foreign_key", checks._union(_foreign(Warehouse(spark, tables_dir))))


def check_value_range(spark, tables_dir):
    return _out("check_value_range", checks._union(_value_range(Warehouse(spark, tables_dir))))


def check_valid_interval(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return _out("check_valid_interval", checks._union(_checks_named(w, ["subscription_valid_effective_interval"])))


def check_no_overlap(spark, tables_dir):
    return _out("check_no_overlap", checks.check_no_overlap(Warehouse(spark, tables_dir).terms))


def check_cutoff(spark, tables_dir, as_of: date = DEFAULTS.as_of):
    w = Warehouse(spark, tables_dir, as_of)
    return _out("check_cutoff", checks._union(_checks_named(w, ["curated_usage_respects_asof"])))


def check_outcome_flags(spark, tables_dir):
    return _out("check_outcome_flags", checks._union(_outcome(Warehouse(spark, tables_dir))))


def check_reconciles(spark, tables_dir):
    return _out("check_reconciles", checks._union(_reconciles(Warehouse(spark, tables_dir))))


def contract_report_from(w: Warehouse) -> DataFrame:
    """All 32 table contracts; checks of one staged table share a single scan."""
    per_table = [checks.table_checks(df, exprs) for df, exprs in _per_table(w)]
    rows = per_table + _foreign(w) + _derived_ranges(w) + [checks.check_no_overlap(w.terms)] + _reconciles(w)
    return checks.contract_report(rows)


def contract_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of) -> DataFrame:
    return _out("contract_report", contract_report_from(Warehouse(spark, tables_dir, as_of)))


# ---------------------------------------------------------------- forecast
class ForecastRun:
    """Snapshots, labelled features and the fitted win model, built once per run.

    The labelled feature table feeds fitting, scoring and every metric, so it
    is written once to the shared checkpoint folder instead of being recomputed.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, dates=None, horizon_days: int = DEFAULTS.horizon_days):
        from revlens.operators import forecast as fc
        from revlens.session import materialize

        self.w = Warehouse(spark, tables_dir)
        w = self.w
        word = staging.classify_accounts(w.accounts_clean, match="word")
        self.snapshots = fc.forecast_deal_snapshots(w.opportunities, w.history, word, dates)
        feats = fc.snapshot_features(self.snapshots, w.history, w.accounts_clean, w.fx, dates)
        self.features = materialize(fc.label_wins(feats, horizon_days), "forecast-features")
        self._model = None

    def split(self, name: str) -> DataFrame:
        return self.features.filter(F.col("split") == name)

    @property
    def model(self):
        from revlens.operators.forecast import WinModel
        if self._model is None:
            self._model = WinModel(self.split("train"))
        return self._model

    def scored(self, name: str) -> DataFrame:
        return self.model.score(self.split(name))


def forecast_deal_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revlens.operators import forecast as fc
    w = Warehouse(spark, tables_dir)
    word = staging.classify_accounts(w.accounts_clean, match="word")
    return _out("forecast_deal_snapshots", fc.forecast_deal_snapshots(w.opportunities, w.history, word))


def snapshot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("snapshot_features", ForecastRun(spark, tables_dir).features)


def label_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("label_wins", ForecastRun(spark, tables_dir).features)


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs of every snapshot row, with statistics fitted on training rows."""
    run = ForecastRun(spark, tables_dir)
    return run.model.features(run.features).select(
        "snapshot_date", "split", "opportunity_id", F.col("won_92d").cast("int").alias("label"), "feature_vector")


def fit_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted intercept and coefficients of the win model, one row per feature."""
    return ForecastRun(spark, tables_dir).model.coefficients()


def score_open_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revlens.operators import forecast as fc
    run = ForecastRun(spark, tables_dir)
    return _out("score_open_deals", fc.scored_deals(run.model, run.split("current")))


def forecast_backtest_from(run: ForecastRun) -> DataFrame:
    from revlens.operators import forecast as fc
    current = fc.scored_deals(run.model, run.split("current"))
    return fc.forecast_backtest(run.scored("holdout"), current, run.model.training_rows)


def forecast_rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revlens.operators import forecast as fc
    dates = [*DEFAULTS.train_dates, DEFAULTS.holdout_date]
    return _out("forecast_rolling_backtest", fc.rolling_backtest(ForecastRun(spark, tables_dir).features, dates))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out("forecast_backtest", forecast_backtest_from(ForecastRun(spark, tables_dir)))


def bookings_interval(spark: SparkSession, tables_dir: str, trials: int = DEFAULTS.trials,
                      seed: int = DEFAULTS.seed) -> DataFrame:
    from revlens.operators import forecast as fc
    run = ForecastRun(spark, tables_dir)
    return _out("bookings_interval", fc.bookings_interval(run.scored("current"), trials, seed))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revlens.operators import forecast as fc
    return _out("roc_auc", fc.roc_auc(ForecastRun(spark, tables_dir).scored("holdout")))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revlens.operators import forecast as fc
    return _out("average_precision", fc.average_precision(ForecastRun(spark, tables_dir).scored("holdout")))


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revlens.operators import forecast as fc
    return _out("brier_score", fc.brier_score(ForecastRun(spark, tables_dir).scored("holdout")))


def churn_forecast(spark: SparkSession, tables_dir: str, test: date = DEFAULTS.churn_test_date, current: date = DEFAULTS.as_of) -> DataFrame:
    from revlens.operators import churn
    w = Warehouse(spark, tables_dir, current)
    months = churn.event_months(w.raw.product_usage_events)
    return _out("churn_forecast", churn.churn_forecast(w.terms, w.fx, w.accounts_clean, months, test, current))

"""End-to-end plans: the warehouse build, the engagement study and the bookings forecast.

Each writes its published tables and exports under one output folder (by
default a new folder inside the session's shared checkpoint folder) and
returns a small DataFrame read back from what it wrote, so collecting the
result does not recompute the plan.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.functions import conform
from revlens.operators import account_view, checks, deals, revenue, usage
from revlens.operators import health as hl
from revlens.plans import jobs
from revlens.plans.schemas import SCHEMAS
from revlens.plans.warehouse import Warehouse
from revlens.session import materialize
from revlens.sources import publication, sinks
from revlens.sources.ingestion import ingestion_log
from revlens.sources.landing import land_delivered


def warehouse_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    as_of: date = DEFAULTS.as_of, enforce: bool = False) -> DataFrame:
    """Build the warehouse as of the cut-off.

    Lands every source from the files in `tables_dir` and writes the ingestion
    log; writes the staged and curated tables, the marts and the audit into a
    folder of this build; then runs every table contract against what was
    written and reports them. Only then is the build published: until that
    moment readers of `out_dir` see the previous one. With `enforce=True` a build
    that breaks a contract fails once, listing every failed contract, and is not
    published. Returns the contract report.
    """
    home = sinks.output_folder(spark, out_dir, "warehouse")
    out = publication.new_build(home)
    raw = land_delivered(spark, tables_dir, os.path.join(home, "raw"))
    sinks.write_table(ingestion_log(raw), os.path.join(out, "ingestion_log"))
    w = Warehouse(spark, tables_dir, as_of, raw=raw)
    t = {}

    def publish(name: str, df: DataFrame, partition_by=None, spread_by=None) -> None:
        path = os.path.join(out, name)
        sinks.write_table(df, path, partition_by, spread_by)
        t[name] = path

    publish("stg_accounts", w.accounts)
    publish("stg_subscriptions", w.subscriptions)
    publish("dim_user", w.users)
    publish("stg_opportunities", w.opportunities)
    publish("stg_stage_history", w.history)
    publish("stg_fx_rates", w.fx)
    publish("fct_subscription_terms", conform(w.terms, SCHEMAS["effective_terms"]))
    publish("stg_usage_events", conform(w.events, SCHEMAS["dedupe_events"]), ["event_date"], ["event_id"])
    publish("fct_cs_health", conform(w.health, SCHEMAS["dedupe_health"]))
    # downstream marts read the published tables, not the raw plan
    terms = spark.read.parquet(t["fct_subscription_terms"])
    fx = spark.read.parquet(t["stg_fx_rates"])
    events = spark.read.parquet(t["stg_usage_events"])
    health = spark.read.parquet(t["fct_cs_health"])
    publish("fct_opportunity", conform(w.enriched, SCHEMAS["enrich_opportunities"]))
    enriched = spark.read.parquet(t["fct_opportunity"])
    publish("int_account_hierarchy", conform(w.hierarchy, SCHEMAS["account_hierarchy"]))
    hierarchy = spark.read.parquet(t["int_account_hierarchy"])
    from revlens.operators import accounts as acct
    publish("dim_account", conform(acct.dim_account(w.accounts, hierarchy), SCHEMAS["dim_account"]))
    dim = spark.read.parquet(t["dim_account"])
    publish("fct_arr_account_monthly", conform(revenue.arr_account_monthly(terms, fx, DEFAULTS.spine_start, as_of),
                                                SCHEMAS["arr_account_monthly"]))
    current = events.filter(~F.col("is_future_event"))
    publish("fct_usage_account_monthly", conform(usage.usage_account_monthly(current), SCHEMAS["usage_account_monthly"]))
    monthly_usage = spark.read.parquet(t["fct_usage_account_monthly"])
    movement = revenue.classify_arr_movement(revenue.boundary_arr(terms, fx))
    bridge = revenue.arr_bridge(movement).join(revenue.retention_rates(movement).drop("opening_arr_usd"),
                                               ["period_start", "period_end"])
    publish("mart_retention_metrics", bridge)
    headline = conform(deals.headline_metrics(revenue.active_arr(terms, fx, as_of), enriched, as_of), SCHEMAS["headline_metrics"])
    publish("mart_headline_metrics", headline)
    sinks.export_csv(spark.read.parquet(t["mart_headline_metrics"]), os.path.join(out, "exports", "headline_metrics"))
    publish("mart_pipeline_by_stage", conform(deals.open_deals_by_stage(enriched, as_of), SCHEMAS["open_deals_by_stage"]))
    sinks.export_csv(spark.read.parquet(t["mart_pipeline_by_stage"]), os.path.join(out, "exports", "pipeline_by_stage"),
                     ["stage_order", "stage_asof"])
    arr = revenue.account_arr(terms, fx, as_of)
    a360 = account_view.account_360(dim, arr, usage.usage_run_rate(monthly_usage), hl.latest_health(health))
    publish("mart_account_360", conform(a360, SCHEMAS["account_360"]))
    sinks.export_csv(spark.read.parquet(t["mart_account_360"]), os.path.join(out, "exports", "account_360"), ["account_id"])
    sinks.export_csv(revenue.arr_trend(spark.read.parquet(t["fct_arr_account_monthly"])),
                     os.path.join(out, "exports", "arr_monthly"))
    # audits and contracts check what was published, not a recomputation of it
    published = {"accounts": "stg_accounts", "accounts_clean": "stg_accounts", "subscriptions": "stg_subscriptions",
                 "users": "dim_user", "opportunities": "stg_opportunities", "history": "stg_stage_history",
                 "fx": "stg_fx_rates", "terms": "fct_subscription_terms", "events": "stg_usage_events",
                 "health": "fct_cs_health", "enriched": "fct_opportunity", "hierarchy": "int_account_hierarchy"}
    for attr, name in published.items():
        w.__dict__[attr] = spark.read.parquet(t[name])
    audit = conform(jobs.audit_report_from(w), SCHEMAS["audit_report"])
    publish("audit_data_quality", audit)
    sinks.export_csv(spark.read.parquet(t["audit_data_quality"]), os.path.join(out, "exports", "data_quality_audit"),
                     [F.col("severity_rank").desc(), "issue"])
    report = conform(jobs.contract_report_from(w), SCHEMAS["contract_report"])
    publish("contract_report", report)
    written = spark.read.parquet(t["contract_report"]).orderBy("check_name")
    if enforce:
        checks.enforce_contracts(written)
    publication.publish(spark, home, out)
    return written


def engagement_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The engagement study: daily series, incident loss, period change and the re-engagement cohort.

    Exports the daily series, the candidate accounts (by ARR) and the monthly
    health table as CSV, and the one-row summary as JSON.
    """
    out = sinks.output_folder(spark, out_dir, "engagement")
    w = Warehouse(spark, tables_dir)
    daily = materialize(conform(w.daily, SCHEMAS["engagement_daily"]), "daily")
    sinks.export_csv(daily, os.path.join(out, "engagement_daily"), ["event_date"])
    cands = materialize(conform(account_view.reengagement_candidates(w.account_360), SCHEMAS["reengagement_candidates"]), "cohort")
    sinks.export_csv(cands, os.path.join(out, "targeted_reengagement_accounts"), [F.col("arr_usd").desc(), "account_id"])
    sinks.export_csv(conform(hl.health_monthly(w.health), SCHEMAS["health_monthly"]),
                     os.path.join(out, "cs_health_monthly"), ["snapshot_month"])
    loss = usage.capture_loss(daily)
    change = usage.period_change(daily)
    cohort = cands.agg(F.count(F.lit(1)).alias("targeted_accounts"), F.sum("arr_usd").alias("_arr"))
    from revlens.functions import one_row
    row = one_row(loss, change, cohort)
    summary = row.select(
        F.bround("pre_daily_events", 1).alias("pre_incident_daily_events"),
        F.bround("incident_daily_events", 1).alias("incident_daily_events"),
        F.bround("post_daily_events", 1).alias("post_incident_daily_events"),
        F.bround("capture_loss_pct", 1).alias("estimated_capture_loss_pct"),
        F.bround("missing_events", 0).cast("bigint").alias("estimated_missing_events"),
        F.bround("before_daily_events", 1).alias("jan_feb_daily_events"),
        F.bround("after_daily_events", 1).alias("apr_jun_daily_events"),
        F.bround("change_pct", 1).alias("apr_jun_vs_jan_feb_pct"),
        "targeted_accounts",
        F.bround(F.coalesce(F.col("_arr"), F.lit(0)).cast("double"), 2).alias("targeted_arr_usd"))
    summary_path = os.path.join(out, "engagement_summary")
    sinks.export_json(conform(summary, SCHEMAS["engagement_analysis"]), summary_path)
    return spark.read.schema(SCHEMAS["engagement_analysis"]).json(summary_path)


def bookings_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      trials: int = DEFAULTS.trials, seed: int = DEFAULTS.seed) -> DataFrame:
    """The bookings forecast end to end, with the scores CSV and the JSON summary."""
    from revlens.operators import forecast as fc
    out = sinks.output_folder(spark, out_dir, "forecast")
    run = jobs.ForecastRun(spark, tables_dir)
    current = materialize(conform(fc.scored_deals(run.model, run.split("current")), SCHEMAS["score_open_deals"]), "scores")
    sinks.export_csv(current, os.path.join(out, "pipeline_forecast_scores"),
                     [F.col("expected_bookings_usd").desc_nulls_last(), "opportunity_id"])
    holdout = run.scored("holdout")
    back = fc.forecast_backtest(holdout, current, run.model.training_rows)
    interval = fc.bookings_interval(current, trials, seed)
    from revlens.functions import one_row
    row = one_row(back, interval.drop("trials"), fc.roc_auc(holdout).select("roc_auc"),
                  fc.average_precision(holdout), fc.brier_score(holdout))
    cents = ["current_open_growth_pipeline_usd", "forecast_expected_usd", "p10_usd", "p50_usd", "p90_usd",
             "holdout_expected_bookings_usd", "holdout_actual_bookings_usd"]
    names = {"p10_usd": "forecast_p10_usd", "p50_usd": "forecast_p50_usd", "p90_usd": "forecast_p90_usd"}
    summary = row.select(
        *[F.round(c, 2).alias(names.get(c, c)) for c in cents],
        F.round("roc_auc", 3).alias("holdout_auc"), F.round("average_precision", 3).alias("holdout_average_precision"),
        F.round("brier_score", 3).alias("holdout_brier"), F.round("holdout_error_pct", 1).alias("holdout_error_pct"),
        "training_rows", "holdout_rows", "current_scored_opportunities")
    summary_path = os.path.join(out, "pipeline_forecast_summary")
    sinks.export_json(conform(summary, SCHEMAS["bookings_forecast"]), summary_path)
    return spark.read.schema(SCHEMAS["bookings_forecast"]).json(summary_path)

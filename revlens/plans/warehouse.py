"""The staged warehouse: cleaned sources and shared intermediate tables.

Each property builds its DataFrame once per Warehouse and reuses it, so a job
that needs deals, terms and accounts plans each of them a single time.
Nothing runs until an action is called, except the few small checkpointed
loops (cursor chains, account hierarchy).
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revlens.config import DEFAULTS
from revlens.operators import deals, revenue, staging, terms, usage
from revlens.operators import accounts as acct
from revlens.operators import health as hl
from revlens.sources import api_pages
from revlens.sources.publication import published_table
from revlens.sources.tables import RawTables


class Warehouse:
    """Tables staged from the landed sources in `tables_dir`, or from `raw`.

    With `published`, the output folder of a warehouse build, usage events come
    from its table, which is deduplicated and partitioned by date.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: date = DEFAULTS.as_of, raw: RawTables | None = None,
                 published: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of
        self.raw = raw or RawTables(spark, tables_dir)
        self.published = published

    # staging
    @cached_property
    def accounts_clean(self) -> DataFrame:
        return staging.clean_accounts(self.raw.crm_accounts)

    @cached_property
    def accounts(self) -> DataFrame:
        return staging.classify_accounts(self.accounts_clean)

    @cached_property
    def users(self) -> DataFrame:
        return staging.clean_users(self.raw.crm_users)

    @cached_property
    def opportunities(self) -> DataFrame:
        return staging.clean_opportunities(self.raw.crm_opportunities)

    @cached_property
    def history(self) -> DataFrame:
        return staging.clean_stage_history(self.raw.crm_opportunity_stage_history)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return staging.clean_subscriptions(self.raw.billing_subscriptions)

    @cached_property
    def terms(self) -> DataFrame:
        return terms.effective_terms(self.subscriptions)

    @cached_property
    def fx(self) -> DataFrame:
        return staging.clean_fx_rates(self.raw.fx_rates_daily)

    @cached_property
    def events(self) -> DataFrame:
        if self.published:
            return published_table(self.spark, self.published, "stg_usage_events")
        return staging.dedupe_events(self.raw.product_usage_events, self.as_of)

    @cached_property
    def current_events(self) -> DataFrame:
        return staging.current_events(self.events)

    @cached_property
    def chain(self) -> DataFrame:
        return api_pages.resolve_cursor_chain(self.raw.cs_health_pages)

    @cached_property
    def health_items(self) -> DataFrame:
        return api_pages.flatten_health_pages(self.raw.cs_health_pages, self.chain)

    @cached_property
    def health(self) -> DataFrame:
        return api_pages.dedupe_health(self.health_items)

    # intermediate and marts
    @cached_property
    def enriched(self) -> DataFrame:
        return deals.enrich_opportunities(self.opportunities, self.accounts, self.history, self.fx, self.as_of)

    @cached_property
    def deal_states(self) -> DataFrame:
        return deals.deal_states(self.opportunities, self.accounts, self.history, self.as_of)

    @cached_property
    def active_arr(self) -> DataFrame:
        return revenue.active_arr(self.terms, self.fx, self.as_of)

    @cached_property
    def account_arr(self) -> DataFrame:
        return revenue.account_arr(self.terms, self.fx, self.as_of)

    @cached_property
    def hierarchy(self) -> DataFrame:
        return acct.account_hierarchy(self.accounts_clean)

    @cached_property
    def dim_account(self) -> DataFrame:
        return acct.dim_account(self.accounts, self.hierarchy)

    @cached_property
    def usage_monthly(self) -> DataFrame:
        return usage.usage_account_monthly(self.current_events)

    @cached_property
    def daily(self) -> DataFrame:
        return usage.engagement_daily(self.current_events)

    @cached_property
    def run_rate(self) -> DataFrame:
        return usage.usage_run_rate(self.usage_monthly)

    @cached_property
    def latest_health(self) -> DataFrame:
        return hl.latest_health(self.health)

    @cached_property
    def account_360(self) -> DataFrame:
        from revlens.operators.account_view import account_360
        return account_360(self.dim_account, self.account_arr, self.run_rate, self.latest_health)

    @cached_property
    def movement(self) -> DataFrame:
        return revenue.classify_arr_movement(revenue.boundary_arr(self.terms, self.fx))

    @cached_property
    def open_value(self) -> DataFrame:
        return deals.open_deal_value(self.enriched, self.as_of)

    @cached_property
    def headline(self) -> DataFrame:
        return deals.headline_metrics(self.active_arr, self.enriched, self.as_of)

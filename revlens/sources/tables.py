"""Explicit schemas of the landed raw sources and a reader for them.

Each source is read with its own schema, never an inferred one, so a drifted
file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

HEALTH_ITEM = (
    "struct<snapshot_id:string,account_id:string,snapshot_month:date,health_score:double,"
    "csm_user_id:string,renewal_risk:string,open_tickets:int>"
)

RAW_SCHEMAS = {
    "crm_users": (
        "user_id string, full_name string, email string, role string, manager_user_id string, "
        "region string, team string, hire_date date, is_active string"
    ),
    "crm_accounts": (
        "account_id string, account_name string, domain string, region string, segment string, "
        "industry string, owner_user_id string, created_at timestamp_ntz, is_deleted string, "
        "parent_account_id string, billing_currency string"
    ),
    "crm_opportunities": (
        "opportunity_id string, account_id string, opportunity_name string, owner_user_id string, "
        "opportunity_type string, amount decimal(18,2), currency string, created_date date, "
        "close_date date, stage_name string, is_closed string, is_won string, "
        "forecast_category string, lead_source string"
    ),
    "crm_opportunity_stage_history": (
        "history_id string, opportunity_id string, from_stage string, to_stage string, "
        "changed_at timestamp_ntz, changed_by_user_id string"
    ),
    "billing_subscriptions": (
        "subscription_id string, account_id string, source_opportunity_id string, "
        "product_name string, arr decimal(18,2), currency string, term_start_date date, "
        "term_end_date date, billing_frequency string, status string, "
        "replaced_by_subscription_id string"
    ),
    "fx_rates_daily": "rate_date date, currency string, rate_to_usd decimal(12,6)",
    "product_usage_events": (
        "event_id string, account_id string, user_email string, event_name string, "
        "event_ts timestamp_ntz, session_id string, source_file string, ingest_seq bigint"
    ),
    "cs_health_pages": (
        f"request string, extract_id string, page int, page_size int, next_cursor string, "
        f"results array<{HEALTH_ITEM}>, error string, status int, retry_after_seconds int, "
        f"retry_url string, received_at timestamp_ntz"
    ),
}

# Set by planning, not extracted from a system, so ingestion does not log it.
PLANNING_SCHEMAS = {"bookings_targets": "quarter_start date, quarter_end date, target_usd decimal(18,2)"}

TABULAR_SOURCES = (
    "crm_users", "crm_accounts", "crm_opportunities", "crm_opportunity_stage_history",
    "billing_subscriptions", "fx_rates_daily",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed source table from `tables_dir` with its explicit schema."""
    return spark.read.schema((RAW_SCHEMAS | PLANNING_SCHEMAS)[name]).parquet(table_path(tables_dir, name))


class RawTables:
    """Lazy access to the landed sources under one folder, or at the given `paths`."""

    def __init__(self, spark: SparkSession, tables_dir: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.paths = paths or {}
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS and name not in PLANNING_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = (self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.paths[name]) if name in self.paths
                                 else read_table(self.spark, self.tables_dir, name))
        return self._cache[name]

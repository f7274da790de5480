"""Staging: typed, trimmed copies of the raw CRM, billing, FX and usage sources.

Nothing is dropped or merged here; defects are kept so that audits can count
them and downstream jobs can decide how to treat them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS, TEST_NAME_FRAGMENTS, WORD_NAME_FRAGMENTS
from revlens.functions import blank_to_null, clean_text, lookup_table, text_flag, utc_date, whole_word_pattern


def clean_accounts(raw: DataFrame) -> DataFrame:
    """One row per raw account: ids and names trimmed, domain lower-cased, blanks NULL."""
    return raw.select(
        clean_text("account_id").alias("account_id"),
        clean_text("account_name").alias("account_name"),
        F.lower(clean_text("domain")).alias("domain"),
        blank_to_null("region").alias("region"),
        blank_to_null("segment").alias("segment"),
        blank_to_null("industry").alias("industry"),
        blank_to_null("owner_user_id").alias("owner_user_id"),
        F.col("created_at"),
        text_flag("is_deleted").alias("is_deleted"),
        blank_to_null("parent_account_id").alias("parent_account_id"),
        blank_to_null("billing_currency").alias("billing_currency"),
    )


def classify_accounts(accounts: DataFrame, test_domains: Sequence[str] = DEFAULTS.test_domains,
                      match: str = "substring") -> DataFrame:
    """Add is_internal_test and is_commercial_account to cleaned accounts.

    `match='substring'` finds the name fragments anywhere (so 'Latest' counts
    as a test account) and keeps SQL's three-valued logic for a NULL domain.
    `match='word'` requires 'test' and 'demo' as whole words and treats a
    NULL domain as not listed.
    """
    name = F.lower(F.col("account_name"))
    listed = F.col("domain").isin(list(test_domains))
    if match == "substring":
        name_hit = None
        for frag in TEST_NAME_FRAGMENTS:
            hit = name.contains(frag)
            name_hit = hit if name_hit is None else (name_hit | hit)
        internal = listed | F.coalesce(name_hit, F.lit(False))
    elif match == "word":
        pattern = "|".join(
            [whole_word_pattern(w) for w in WORD_NAME_FRAGMENTS]
            + [f for f in TEST_NAME_FRAGMENTS if f not in WORD_NAME_FRAGMENTS]
        )
        internal = F.coalesce(listed, F.lit(False)) | F.coalesce(name.rlike(pattern), F.lit(False))
    else:
        raise ValueError(f"match must be 'substring' or 'word', not {match!r}")
    return (accounts
            .withColumn("is_internal_test", internal)
            .withColumn("is_commercial_account", ~F.col("is_deleted") & ~F.col("is_internal_test")))


def clean_users(raw: DataFrame) -> DataFrame:
    """One row per employee: trimmed, email lower-cased, blanks NULL, flag typed."""
    return raw.select(
        clean_text("user_id").alias("user_id"),
        clean_text("full_name").alias("full_name"),
        F.lower(clean_text("email")).alias("email"),
        clean_text("role").alias("role"),
        blank_to_null("manager_user_id").alias("manager_user_id"),
        blank_to_null("region").alias("region"),
        blank_to_null("team").alias("team"),
        F.col("hire_date"),
        text_flag("is_active").alias("is_active"),
    )


def clean_opportunities(raw: DataFrame) -> DataFrame:
    """One row per deal, none dropped, with is_monetary_valid = amount > 0."""
    return raw.select(
        clean_text("opportunity_id").alias("opportunity_id"),
        clean_text("account_id").alias("account_id"),
        clean_text("opportunity_name").alias("opportunity_name"),
        clean_text("owner_user_id").alias("owner_user_id"),
        clean_text("opportunity_type").alias("opportunity_type"),
        F.col("amount"),
        clean_text("currency").alias("currency"),
        F.col("created_date"),
        F.col("close_date"),
        clean_text("stage_name").alias("stage_name"),
        text_flag("is_closed").alias("is_closed"),
        text_flag("is_won").alias("is_won"),
        clean_text("forecast_category").alias("forecast_category"),
        blank_to_null("lead_source").alias("lead_source"),
        F.coalesce(F.col("amount") > 0, F.lit(False)).alias("is_monetary_valid"),
    )


def clean_stage_history(raw: DataFrame) -> DataFrame:
    """One row per transition, repeats kept; a blank origin stage becomes NULL."""
    return raw.select(
        clean_text("history_id").alias("history_id"),
        clean_text("opportunity_id").alias("opportunity_id"),
        blank_to_null("from_stage").alias("from_stage"),
        clean_text("to_stage").alias("to_stage"),
        F.col("changed_at"),
        clean_text("changed_by_user_id").alias("changed_by_user_id"),
    )


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """One row per term, none dropped; blank deal and successor links become NULL."""
    return raw.select(
        clean_text("subscription_id").alias("subscription_id"),
        clean_text("account_id").alias("account_id"),
        blank_to_null("source_opportunity_id").alias("source_opportunity_id"),
        clean_text("product_name").alias("product_name"),
        F.col("arr"),
        clean_text("currency").alias("currency"),
        F.col("term_start_date"),
        F.col("term_end_date"),
        clean_text("billing_frequency").alias("billing_frequency"),
        clean_text("status").alias("status"),
        blank_to_null("replaced_by_subscription_id").alias("replaced_by_subscription_id"),
    )


def clean_fx_rates(raw: DataFrame) -> DataFrame:
    """One row per rate: date, trimmed currency, rate to USD. Gaps stay gaps."""
    return raw.select("rate_date", clean_text("currency").alias("currency"), "rate_to_usd")


def flag_future_events(events: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Mark, without dropping, events whose UTC date is after the cut-off."""
    return events.withColumn("is_future_event", utc_date("event_ts") > F.lit(as_of))


def dedupe_events(raw: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """One row per event_id: the first-received delivery, trimmed, with the future flag.

    Redeliveries are rare, so the ids that may occur more than once are found
    first, by counting a digest of each id. All other rows pass as they are read;
    only these are gathered by id, which also tells apart ids that share a digest,
    and reduced to the delivery that arrived first.
    """
    digest = F.xxhash64("event_id")
    repeated = lookup_table(raw.groupBy(digest.alias("_digest")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_digest"), "repeated")
    same = digest == F.col("_digest")
    payload = [c for c in raw.columns if c != "event_id"]
    again = (raw.join(repeated, same, "left_semi").groupBy("event_id")
             .agg(F.min_by(F.struct(*payload), F.col("ingest_seq")).alias("e")).select("event_id", "e.*"))
    return clean_event_rows(raw.join(repeated, same, "left_anti").unionByName(again), as_of)


def clean_event_rows(raw: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Trim and flag every delivered event row (no deduplication); event_id stays as received."""
    return raw.select(
        "event_id",
        clean_text("account_id").alias("account_id"),
        F.lower(clean_text("user_email")).alias("user_email"),
        clean_text("event_name").alias("event_name"),
        "event_ts",
        utc_date("event_ts").alias("event_date"),
        clean_text("session_id").alias("session_id"),
        "ingest_seq",
        (utc_date("event_ts") > F.lit(as_of)).alias("is_future_event"),
    )


def current_events(curated: DataFrame) -> DataFrame:
    """Deduplicated events on or before the cut-off (the future flag is false)."""
    return curated.filter(~F.col("is_future_event"))

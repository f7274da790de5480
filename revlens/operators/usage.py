"""Product usage and engagement diagnostics over deduplicated events.

Distinct counts are exact (Spark expands them into one partial aggregate per
distinct column); a sketch-based variant exists for very large logs. Daily
series are small (one row per day), so window means over them are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.config import DEFAULTS
from revlens.functions import double_ratio


def usage_account_monthly(events: DataFrame) -> DataFrame:
    """Per account and UTC month: events, distinct users and distinct sessions.

    Each event gives one row for its session and one for its user. Equal rows are
    counted first, so that a busy account is spread over many tasks.
    """
    values = events.select("account_id", F.trunc("event_date", "month").alias("usage_month"),
                           F.expr("stack(2, true, session_id, false, user_email) AS (is_session, value)"))
    known = F.col("value").isNotNull()
    return (values.groupBy("account_id", "usage_month", "is_session", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("account_id", "usage_month")
            .agg(F.sum(F.when(F.col("is_session"), F.col("n"))).alias("event_count"),
                 F.count_if(~F.col("is_session") & known).alias("active_users"),
                 F.count_if(F.col("is_session") & known).alias("session_count")))


def engagement_daily(events: DataFrame) -> DataFrame:
    """Per UTC day with events: events and distinct accounts, users and sessions."""
    return (events.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("account_id").alias("active_accounts"),
                 F.countDistinct("user_email").alias("active_users"),
                 F.countDistinct("session_id").alias("sessions"))
            .orderBy("event_date"))


def engagement_daily_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily engagement with HyperLogLog++ distinct counts (relative error about `rsd`)."""
    return (events.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("account_id", rsd).alias("active_accounts"),
                 F.approx_count_distinct("user_email", rsd).alias("active_users"),
                 F.approx_count_distinct("session_id", rsd).alias("sessions"))
            .orderBy("event_date"))


def usage_run_rate(monthly: DataFrame, pre_months: Sequence[date] = DEFAULTS.pre_months,
                   post_months: Sequence[date] = DEFAULTS.post_months) -> DataFrame:
    """Mean monthly events before and after, mean monthly users after, and the ratio.

    Absent months count as zero because sums are divided by the fixed
    number of months; months outside both lists are ignored.
    """
    pre = F.col("usage_month").isin(list(pre_months))
    post = F.col("usage_month").isin(list(post_months))
    agg = monthly.groupBy("account_id").agg(
        (F.sum(F.when(pre, F.col("event_count")).otherwise(0)) / float(len(pre_months))).alias("jan_feb_monthly_events"),
        (F.sum(F.when(post, F.col("event_count")).otherwise(0)) / float(len(post_months))).alias("apr_jun_monthly_events"),
        (F.sum(F.when(post, F.col("active_users")).otherwise(0)) / float(len(post_months))).alias("apr_jun_monthly_users"),
    )
    return agg.withColumn("usage_ratio_post_vs_pre", double_ratio("apr_jun_monthly_events", "jan_feb_monthly_events"))


def _window_stats(daily: DataFrame, windows: dict, group_cols: Sequence[str] = ()) -> DataFrame:
    """Means, sums and day counts of daily events per named inclusive window."""
    aggs = []
    for name, (s, e) in windows.items():
        inside = F.col("event_date").between(F.lit(s), F.lit(e))
        aggs += [F.avg(F.when(inside, F.col("events"))).alias(f"{name}_mean"),
                 F.sum(F.when(inside, F.col("events"))).alias(f"{name}_sum"),
                 F.count_if(inside).alias(f"{name}_days")]
    if group_cols:
        return daily.groupBy(*group_cols).agg(*aggs)
    first, last = min(s for s, _ in windows.values()), max(e for _, e in windows.values())
    return daily.filter(F.col("event_date").between(F.lit(first), F.lit(last))).agg(*aggs)       # so that only these days are read


def capture_loss(daily: DataFrame, pre: tuple = DEFAULTS.capture_pre, incident: tuple = DEFAULTS.capture_incident,
                 post: tuple = DEFAULTS.capture_post) -> DataFrame:
    """Events lost in an incident window, from the neighbouring daily means."""
    st = _window_stats(daily, {"pre": pre, "inc": incident, "post": post})
    baseline = (F.col("pre_mean") + F.col("post_mean")) / 2.0
    expected = baseline * F.col("inc_days")
    inc_events = F.coalesce(F.col("inc_sum"), F.lit(0)).cast("bigint")
    return st.select(
        F.col("pre_mean").alias("pre_daily_events"),
        F.col("inc_mean").alias("incident_daily_events"),
        F.col("post_mean").alias("post_daily_events"),
        F.col("inc_days").cast("bigint").alias("incident_days"),
        inc_events.alias("incident_events"),
        expected.alias("expected_events"),
        ((F.lit(1.0) - double_ratio(inc_events, expected)) * 100.0).alias("capture_loss_pct"),
        (expected - inc_events).alias("missing_events"),
    )


def incident_loss_by_group(events: DataFrame, accounts: DataFrame, pre: tuple = DEFAULTS.capture_pre,
                           incident: tuple = DEFAULTS.capture_incident,
                           post: tuple = DEFAULTS.capture_post) -> DataFrame:
    """Capture loss per event name and per account region.

    Events are first counted per (event name, day) and per (account, day);
    only the second, already small, table is joined to account regions, so a
    hot account is one row per day by the time it meets the join. Groups
    without events in the windows keep their row.
    """
    by_name = (events.groupBy(F.col("event_name").alias("value"), "event_date").agg(F.count(F.lit(1)).alias("events"))
               .withColumn("dimension", F.lit("event_name")))
    reg = accounts.groupBy("account_id").agg(F.min("region").alias("region"))
    by_account = events.groupBy("account_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    by_region = (by_account.join(reg, "account_id", "left")
                 .groupBy(F.col("region").alias("value"), "event_date").agg(F.sum("n").alias("events"))
                 .withColumn("dimension", F.lit("region")))
    daily = by_name.unionByName(by_region)
    st = _window_stats(daily, {"pre": pre, "inc": incident, "post": post}, ["dimension", "value"])
    baseline = (F.col("pre_mean") + F.col("post_mean")) / 2.0
    expected = baseline * F.col("inc_days")
    inc_events = F.coalesce(F.col("inc_sum"), F.lit(0)).cast("bigint")
    return st.select(
        "dimension", "value",
        F.col("pre_mean").alias("pre_daily_events"), F.col("post_mean").alias("post_daily_events"),
        inc_events.alias("incident_events"), expected.alias("expected_events"),
        ((F.lit(1.0) - double_ratio(inc_events, expected)) * 100.0).alias("capture_loss_pct"))


def period_change(daily: DataFrame, before: tuple = DEFAULTS.engagement_before,
                  after: tuple = DEFAULTS.engagement_after) -> DataFrame:
    """Daily event means of two periods and the percentage change between them."""
    st = _window_stats(daily, {"b": before, "a": after})
    return st.select(F.col("b_mean").alias("before_daily_events"), F.col("a_mean").alias("after_daily_events"),
                     ((double_ratio("a_mean", "b_mean") - 1.0) * 100.0).alias("change_pct"))


def completeness(daily: DataFrame, window_days: int = DEFAULTS.monitor_window_days,
                 threshold: float = DEFAULTS.monitor_threshold, last_day: date | None = None) -> DataFrame:
    """Calendar-complete daily volume with a trailing mean and an incompleteness flag.

    Absent days are filled with zero from the first event day to the last
    one (or `last_day`); the trailing mean covers the `window_days`
    preceding days and is NULL until that many days exist. The calendar is
    a single series of days, so its window runs in one small partition.
    """
    bounds = daily.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    if last_day is not None:
        bounds = bounds.select("lo", F.least("hi", F.lit(last_day)).alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    full = (cal.join(daily, "event_date", "left")
            .select("event_date", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts")))
    w = Window.orderBy("event_date").rowsBetween(-window_days, -1)
    n = F.count(F.lit(1)).over(w)
    mean = F.when(n == window_days, F.avg("events").over(w))
    out = full.withColumn("trailing_mean_events", mean)
    out = out.withColumn("completeness_ratio", double_ratio("events", "trailing_mean_events"))
    return out.withColumn("is_incomplete", F.col("completeness_ratio") < threshold).orderBy("event_date")

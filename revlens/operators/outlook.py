"""What became of accounts after a date: whether warning signs came before lost revenue.

Terms, usage months and health snapshots each list the dates that they bear on,
so every source is read once for all dates and nothing is joined to a calendar.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.functions import double_ratio
from revlens.operators import fx as fxops
from revlens.operators.terms import active_on

KEY = ["snapshot_date", "account_id"]


def _dates(dates: Sequence[date]):
    return F.array(*[F.lit(d) for d in dates])


def held_terms(terms: DataFrame, dates: Sequence[date], days: int) -> DataFrame:
    """Each term once per date on which, or `days` after which, it is active: `held_then`, `held_later`."""
    on = F.filter(_dates(dates), lambda d: active_on(d) | active_on(F.date_add(d, days)))
    lines = terms.select("*", F.explode(on).alias("snapshot_date")).withColumn("later_date", F.date_add("snapshot_date", days))
    return lines.withColumn("held_then", active_on(F.col("snapshot_date"))).withColumn("held_later", active_on(F.col("later_date")))


def usage_fell(monthly: DataFrame, dates: Sequence[date], ratio: float = DEFAULTS.reengagement_ratio) -> DataFrame:
    """Whether an account's monthly events up to a date are below `ratio` times those of four and five months before.

    The date's month and the two before it are averaged; months without events count as 0.
    """
    near = F.filter(_dates(dates), lambda d: F.col("usage_month").between(F.add_months(F.trunc(d, "month"), -5), F.trunc(d, "month")))
    months = monthly.select("account_id", "event_count", "usage_month", F.explode(near).alias("snapshot_date"))
    age = F.months_between(F.trunc("snapshot_date", "month"), "usage_month")
    recent, before = (F.sum(F.when(within, F.col("event_count")).otherwise(0)) / float(n) for within, n in ((age <= 2, 3), (age >= 4, 2)))
    return months.groupBy(KEY).agg(recent.alias("recent"), before.alias("before")).select(
        *KEY, ((F.col("before") > 0) & (F.col("recent") < F.col("before") * ratio)).alias("usage_fell"))


def at_risk(health: DataFrame, dates: Sequence[date], risks: Sequence[str] = DEFAULTS.reengagement_risks) -> DataFrame:
    """Whether an account's latest health snapshot up to the month of a date names one of `risks`."""
    known = F.filter(_dates(dates), lambda d: F.col("snapshot_month") <= F.trunc(d, "month"))
    seen = health.select("account_id", "renewal_risk", "snapshot_month", "snapshot_id", F.explode(known).alias("snapshot_date"))
    return seen.groupBy(KEY).agg(F.max_by("renewal_risk", F.struct("snapshot_month", "snapshot_id")).alias("risk")).select(
        *KEY, F.col("risk").isin(list(risks)).alias("at_risk"))


def reengagement_backtest(terms: DataFrame, fx: DataFrame, monthly: DataFrame, health: DataFrame, dates: Sequence[date],
                          days: int = DEFAULTS.reengagement_days) -> DataFrame:
    """ARR kept by accounts whose contract was about to end, by the two signs that the re-engagement programme acts on.

    Opening and ending ARR take the rate known on the later day, so exchange
    rates alone move nothing; terms in a currency without one are left out.
    """
    lines = fxops.with_rate_asof(held_terms(terms, dates, days), fx, "later_date").filter("fx_rate is not null")
    zero = F.lit(0).cast("decimal(38,8)")
    opening, ending = (F.coalesce(F.sum(F.when(F.col(held), fxops.usd("arr", "fx_rate"))), zero) for held in ("held_then", "held_later"))
    accounts = lines.groupBy(KEY).agg(
        opening.alias("opening"), ending.alias("ending"),
        F.bool_or(F.col("held_then") & (F.col("effective_end_date") <= F.col("later_date"))).alias("ends")).filter("opening > 0 and ends")
    signs = accounts.join(usage_fell(monthly, dates), KEY, "left").join(at_risk(health, dates), KEY, "left").fillna(False, ["usage_fell", "at_risk"])
    return signs.groupBy("snapshot_date", "usage_fell", "at_risk").agg(
        F.count("*").alias("accounts"), F.count_if(F.col("ending") <= 0).alias("lost_accounts"),
        F.sum("opening").alias("opening_arr_usd"), F.sum("ending").alias("ending_arr_usd")).withColumn(
        "nrr", double_ratio("ending_arr_usd", "opening_arr_usd"))

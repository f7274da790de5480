"""Annual recurring revenue: point-in-time ARR, month-end facts and the ARR bridge.

Terms are never joined against a calendar. Each term instead lists the
reporting dates it covers (a `filter` over a literal array of dates, whose
size is fixed by the parameters), so the work is linear in terms x dates and
no nested-loop join appears. Rates come from a broadcast of the few dates
needed. Sums stay in decimal, so movement classification is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.functions import double_ratio
from revlens.operators import fx as fxops
from revlens.operators.terms import active_on


def month_ends(start: date, as_of: date) -> list[date]:
    """Month-ends from start's month until the first one on or after as_of."""
    out = []
    y, m = start.year, start.month
    while True:
        nxt = date(y + (m // 12), m % 12 + 1, 1)
        end = nxt - timedelta(days=1)
        out.append(end)
        if end >= as_of:
            return out
        y, m = nxt.year, nxt.month


def month_end_spine(spark: SparkSession, fx: DataFrame, start: date = DEFAULTS.spine_start,
                    as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Spine of calendar month-ends with the number of currencies priced on each.

    The spine is generated by Spark from the two parameters (month starts
    stepped by `sequence`, then `last_day`), and rates are counted with one
    aggregate over the rates on those dates.
    """
    first = date(start.year, start.month, 1)
    last = date(as_of.year, as_of.month, 1)
    if last < first:
        last = first
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    ends = month_ends(start, as_of)
    counts = (fx.filter(F.col("rate_date").isin(ends))
              .groupBy(F.col("rate_date").alias("month_end"))
              .agg(F.countDistinct("currency").alias("currencies_with_rate")))
    return (spine.join(F.broadcast(counts), "month_end", "left")
            .select("month_end", F.coalesce("currencies_with_rate", F.lit(0)).cast("bigint").alias("currencies_with_rate")))


def _lines_on(terms: DataFrame, dates: Sequence[date], name: str = "on_date") -> DataFrame:
    """One row per term and reporting date on which it is active."""
    arr = F.array(*[F.lit(d) for d in dates])
    covered = F.filter(arr, lambda d: (F.col("term_start_date") <= d) & (d < F.col("effective_end_date")))
    return terms.select("*", F.explode(covered).alias(name))


def _priced(lines: DataFrame, fx: DataFrame, dates: Sequence[date], date_col: str) -> DataFrame:
    """Inner-join each line to its currency's rate on `date_col`; unpriced lines drop."""
    r = fxops.rates_on(fx, dates).select(
        F.col("currency").alias("_cur"), F.col("rate_date").alias("_rd"), "rate_to_usd")
    return (lines.join(r, (F.col("currency") == F.col("_cur")) & (F.col(date_col) == F.col("_rd")))
            .drop("_cur", "_rd")
            .withColumn("arr_usd_line", fxops.usd("arr", "rate_to_usd")))


def arr_account_monthly(terms: DataFrame, fx: DataFrame, start: date = DEFAULTS.spine_start,
                        as_of: date = DEFAULTS.as_of) -> DataFrame:
    """USD ARR and active lines per account at each month-end of the spine."""
    ends = month_ends(start, as_of)
    lines = _priced(_lines_on(terms, ends, "month_end"), fx, ends, "month_end")
    return (lines.groupBy("account_id", "month_end")
            .agg(F.sum("arr_usd_line").alias("arr_usd"), F.count(F.lit(1)).alias("active_subscription_lines")))


def arr_trend(monthly: DataFrame) -> DataFrame:
    """Total ARR and active accounts per month-end, ascending."""
    return (monthly.groupBy("month_end")
            .agg(F.sum("arr_usd").alias("arr_usd"), F.count(F.lit(1)).alias("active_accounts"))
            .orderBy("month_end"))


def active_lines(terms: DataFrame, fx: DataFrame, as_of: date) -> DataFrame:
    """Terms active on as_of, priced at the rate dated exactly as_of."""
    lines = terms.filter(active_on(as_of)).withColumn("on_date", F.lit(as_of))
    return _priced(lines, fx, [as_of], "on_date")


def active_arr(terms: DataFrame, fx: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """One row: total USD ARR and distinct accounts of terms active on as_of."""
    return (active_lines(terms, fx, as_of)
            .agg(F.sum("arr_usd_line").alias("active_arr_usd"),
                 F.countDistinct("account_id").alias("active_accounts"))
            .select(F.lit(as_of).alias("as_of"), "active_arr_usd", "active_accounts"))


def account_arr(terms: DataFrame, fx: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Per-account USD ARR on as_of with the next contract event (earliest effective end)."""
    return (active_lines(terms, fx, as_of)
            .groupBy("account_id")
            .agg(F.sum("arr_usd_line").alias("arr_usd"), F.min("effective_end_date").alias("next_contract_event_date"))
            .withColumn("days_to_contract_event", F.datediff("next_contract_event_date", F.lit(as_of))))


def arr_stale_rate_fallback(terms: DataFrame, fx: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Per-account ARR on as_of at the latest rate on or before it, with the oldest rate's age."""
    lines = terms.filter(active_on(as_of)).withColumn("on_date", F.lit(as_of))
    latest = fxops.latest_fx_rates(fx, as_of).select(
        F.col("currency").alias("_cur"), "rate_to_usd", "stale_days")
    priced = lines.join(F.broadcast(latest), F.col("currency") == F.col("_cur"))
    return (priced.groupBy("account_id")
            .agg(F.sum(fxops.usd("arr", "rate_to_usd")).alias("arr_usd"),
                 F.count(F.lit(1)).alias("active_lines"),
                 F.max("stale_days").alias("max_rate_age_days")))


def boundary_arr(terms: DataFrame, fx: DataFrame, periods: Sequence[tuple] = DEFAULTS.periods) -> DataFrame:
    """Opening and ending USD ARR per period and account, both at the period-end rate.

    Each term lists the periods for which it is active at either boundary;
    lines whose currency has no rate on the period end drop out.
    """
    per = F.array(*[F.struct(F.lit(s).alias("period_start"), F.lit(e).alias("period_end")) for s, e in periods])
    touching = F.filter(per, lambda p: (
        ((F.col("term_start_date") <= p["period_start"]) & (p["period_start"] < F.col("effective_end_date")))
        | ((F.col("term_start_date") <= p["period_end"]) & (p["period_end"] < F.col("effective_end_date")))))
    lines = terms.select("*", F.explode(touching).alias("p")).select("*", "p.period_start", "p.period_end").drop("p")
    ends = sorted({e for _, e in periods})
    priced = _priced(lines, fx, ends, "period_end")
    zero = F.lit(0).cast("decimal(31,8)")
    opening = F.when(active_on(F.col("period_start")), F.col("arr_usd_line")).otherwise(zero)
    ending = F.when(active_on(F.col("period_end")), F.col("arr_usd_line")).otherwise(zero)
    return (priced.groupBy("period_start", "period_end", "account_id")
            .agg(F.sum(opening).alias("opening_arr_usd"), F.sum(ending).alias("ending_arr_usd")))


def classify_arr_movement(boundary: DataFrame) -> DataFrame:
    """Split each account's change into new, expansion, contraction and churn (exact decimals)."""
    s, e = F.col("opening_arr_usd"), F.col("ending_arr_usd")
    zero = F.lit(0).cast("decimal(38,8)")
    return boundary.select(
        "*",
        F.when((s == 0) & (e > 0), e).otherwise(zero).alias("new_arr"),
        F.when((s > 0) & (e > s), e - s).otherwise(zero).alias("expansion_arr"),
        F.when((e > 0) & (e < s), s - e).otherwise(zero).alias("contraction_arr"),
        F.when((s > 0) & (e == 0), s).otherwise(zero).alias("churn_arr"),
    )


def arr_bridge(movement: DataFrame) -> DataFrame:
    """Per period: opening, ending, the four movements, net new and account counts."""
    s, e = F.col("opening_arr_usd"), F.col("ending_arr_usd")
    return (movement.groupBy("period_start", "period_end")
            .agg(F.sum(s).alias("opening_arr_usd"), F.sum(e).alias("ending_arr_usd"),
                 F.sum("new_arr").alias("new_arr"), F.sum("expansion_arr").alias("expansion_arr"),
                 F.sum("contraction_arr").alias("contraction_arr"), F.sum("churn_arr").alias("churn_arr"),
                 F.count_if(s > 0).alias("opening_accounts"), F.count_if(e > 0).alias("ending_accounts"))
            .withColumn("net_new_arr", F.col("ending_arr_usd") - F.col("opening_arr_usd")))


def arr_bridge_by_segment(movement: DataFrame, accounts: DataFrame) -> DataFrame:
    """The ARR bridge per period and account segment (NULL segment kept as its own group).

    Account totals are classified before the split, so each segment's
    bridge reconciles on its own and the segments add up to the whole.
    """
    seg = accounts.groupBy("account_id").agg(F.min("segment").alias("segment"))
    s, e = F.col("opening_arr_usd"), F.col("ending_arr_usd")
    return (movement.join(seg, "account_id", "left")
            .groupBy("period_start", "period_end", "segment")
            .agg(F.sum(s).alias("opening_arr_usd"), F.sum(e).alias("ending_arr_usd"),
                 F.sum("new_arr").alias("new_arr"), F.sum("expansion_arr").alias("expansion_arr"),
                 F.sum("contraction_arr").alias("contraction_arr"), F.sum("churn_arr").alias("churn_arr"),
                 F.count_if(s > 0).alias("opening_accounts"), F.count_if(e > 0).alias("ending_accounts"))
            .withColumn("net_new_arr", F.col("ending_arr_usd") - F.col("opening_arr_usd")))


def retention_rates(movement: DataFrame, by: Sequence[str] = ("period_start", "period_end"), **more: Column) -> DataFrame:
    """Gross and net revenue retention per period (NULL when opening ARR is 0).

    `by` names the columns that form a row, `more` further aggregates to return.
    """
    s = F.col("opening_arr_usd")
    agg = (movement.groupBy(*by)
           .agg(F.sum(s).alias("opening_arr_usd"),
                F.sum("contraction_arr").alias("_contraction"), F.sum("churn_arr").alias("_churn"),
                F.sum(F.when(s > 0, F.col("ending_arr_usd"))).alias("_cohort_end"),
                *[c.alias(name) for name, c in more.items()]))
    return agg.select(
        *by, "opening_arr_usd",
        double_ratio(F.col("opening_arr_usd") - F.col("_contraction") - F.col("_churn"), "opening_arr_usd").alias("grr"),
        double_ratio(F.coalesce("_cohort_end", F.lit(0)), "opening_arr_usd").alias("nrr"), *more,
    )


def arr_reactivation_split(movement: DataFrame, terms: DataFrame) -> DataFrame:
    """Split each period's new ARR into first-time and reactivated customers.

    An account with new ARR is reactivated when any of its terms started
    before the period start. The earliest start per account is one aggregate,
    joined back to the (much smaller) set of new accounts.
    """
    first_start = terms.groupBy("account_id").agg(F.min("term_start_date").alias("_first_start"))
    new = movement.filter(F.col("new_arr") > 0).join(first_start, "account_id", "left")
    react = F.coalesce(F.col("_first_start") < F.col("period_start"), F.lit(False))
    zero = F.lit(0).cast("decimal(38,8)")
    per = movement.select("period_start", "period_end").distinct()
    split = (new.groupBy("period_start", "period_end")
             .agg(F.sum(F.when(~react, F.col("new_arr")).otherwise(zero)).alias("new_logo_arr"),
                  F.count_if(~react).alias("new_logo_accounts"),
                  F.sum(F.when(react, F.col("new_arr")).otherwise(zero)).alias("reactivation_arr"),
                  F.count_if(react).alias("reactivation_accounts")))
    return (per.join(split, ["period_start", "period_end"], "left")
            .select("period_start", "period_end",
                    F.coalesce("new_logo_arr", zero).alias("new_logo_arr"),
                    F.coalesce("new_logo_accounts", F.lit(0)).alias("new_logo_accounts"),
                    F.coalesce("reactivation_arr", zero).alias("reactivation_arr"),
                    F.coalesce("reactivation_accounts", F.lit(0)).alias("reactivation_accounts")))

"""Currency conversion to USD.

Rates form a small reference table (days x currencies), so lookups join it
by broadcast, always behind a row bound computed from the table or from the
requested dates. Two policies exist: the rate on exactly a date, and the
latest rate on or before a date. The second turns the as-of lookup into an
equi-join on (currency, day) against a forward-filled daily table, so each
row probes one hash bucket instead of scanning a currency's rate history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.functions import guarded_broadcast

# Upper bound on distinct currency codes (ISO 4217 lists fewer than 200).
MAX_CURRENCIES = 400


def unique_rates(fx: DataFrame) -> DataFrame:
    """One rate per (currency, rate_date); repeated copies collapse."""
    return fx.groupBy("currency", "rate_date").agg(F.max("rate_to_usd").alias("rate_to_usd"))


def rates_on(fx: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Rates dated exactly on one of `dates`, ready to broadcast.

    At most len(dates) x currencies rows, a bound known from the arguments.
    """
    dates = list(dates)
    r = unique_rates(fx.filter(F.col("rate_date").isin(dates)))
    return guarded_broadcast(r, len(dates) * MAX_CURRENCIES)


def fx_convert_spot(df: DataFrame, fx: DataFrame, on: date, amount_col: str, out_col: str,
                    currency_col: str = "currency", how: str = "left") -> DataFrame:
    """Convert `amount_col` at the rate dated exactly `on`.

    `how='left'` keeps rows without a rate (NULL result); `how='inner'` drops
    them. The rate table holds at most one row per currency.
    """
    r = rates_on(fx, [on]).select(F.col("currency").alias("_spot_cur"), F.col("rate_to_usd").alias("_spot_rate"))
    j = df.join(r, F.col(currency_col) == F.col("_spot_cur"), how)
    return j.select(*df.columns, usd(amount_col, "_spot_rate").alias(out_col))


def latest_fx_rates(fx: DataFrame, on: date) -> DataFrame:
    """Last observed rate per currency on or before `on`, with its age in days."""
    last = (fx.filter(F.col("rate_date") <= F.lit(on))
            .groupBy("currency")
            .agg(F.max_by(F.struct("rate_date", "rate_to_usd"), F.col("rate_date")).alias("r")))
    return last.select(
        "currency",
        F.col("r.rate_date").alias("observed_date"),
        F.col("r.rate_to_usd").alias("rate_to_usd"),
        F.datediff(F.lit(on), F.col("r.rate_date")).alias("stale_days"),
    )


def _span_bound(fx: DataFrame) -> int:
    """Rows of the forward-filled table: the sum over currencies of their day span."""
    row = (fx.groupBy("currency")
           .agg((F.datediff(F.max("rate_date"), F.min("rate_date")) + 1).alias("days"))
           .agg(F.sum("days").alias("rows")).collect()[0])
    return int(row["rows"] or 0)


def forward_filled_rates(fx: DataFrame) -> DataFrame:
    """One row per currency and calendar day between its first and last rate.

    Each day carries the latest rate dated on or before it (`observed_date`
    is that rate's date). Windows run per currency over its rate dates only.
    """
    r = unique_rates(fx)
    w = Window.partitionBy("currency").orderBy("rate_date")
    ranged = r.withColumn("valid_to", F.coalesce(F.date_sub(F.lead("rate_date").over(w), 1), F.col("rate_date")))
    return ranged.select(
        "currency",
        F.explode(F.sequence("rate_date", "valid_to")).alias("day"),
        F.col("rate_date").alias("observed_date"),
        "rate_to_usd",
    )


def with_rate_asof(df: DataFrame, fx: DataFrame, date_col: str, currency_col: str = "currency",
                   prefix: str = "fx") -> DataFrame:
    """Add `{prefix}_rate` and `{prefix}_observed_date`: the latest rate on or before `date_col`.

    Rows with no earlier rate (or a NULL date) get NULLs; none is dropped.
    Dates after a currency's last rate use that last rate.
    """
    bounds = guarded_broadcast(
        unique_rates(fx).groupBy("currency").agg(F.min("rate_date").alias("_first"), F.max("rate_date").alias("_last"))
        .withColumnRenamed("currency", "_bcur"),
        MAX_CURRENCIES)
    daily = forward_filled_rates(fx).select(
        F.col("currency").alias("_dcur"), F.col("day").alias("_dday"),
        F.col("rate_to_usd").alias(f"{prefix}_rate"), F.col("observed_date").alias(f"{prefix}_observed_date"))
    daily = guarded_broadcast(daily, _span_bound(fx))
    d = F.col(date_col)
    lookup = F.when(d < F.col("_first"), None).when(d > F.col("_last"), F.col("_last")).otherwise(d)
    keyed = df.join(bounds, F.col(currency_col) == F.col("_bcur"), "left").select(*df.columns, lookup.alias("_lookup"))
    out = keyed.join(daily, (F.col(currency_col) == F.col("_dcur")) & (F.col("_lookup") == F.col("_dday")), "left")
    return out.select(*df.columns, f"{prefix}_rate", f"{prefix}_observed_date")


def usd(amount: Column | str, rate: Column | str) -> Column:
    """amount x rate, exact in decimal (decimal(18,2) x decimal(12,6) -> decimal(31,8))."""
    a = F.col(amount) if isinstance(amount, str) else amount
    r = F.col(rate) if isinstance(rate, str) else rate
    return a * r

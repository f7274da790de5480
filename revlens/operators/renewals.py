"""Renewals ahead and retention behind: when contracts end, and how start cohorts keep their ARR."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.config import DEFAULTS
from revlens.functions import double_ratio
from revlens.operators import fx as fxops
from revlens.operators.revenue import active_lines
from revlens.operators.terms import active_on


def _covered_days(terms: DataFrame) -> DataFrame:
    """Days on which a term of an account and product ends while another one runs.

    Starts and ends are summed per day first, so the running total of a key
    passes over calendar days, however many terms the key has.
    """
    change = F.explode(F.array(F.struct(F.col("term_start_date").alias("day"), F.lit(1).alias("change")),
                               F.struct(F.col("effective_end_date").alias("day"), F.lit(-1).alias("change"))))
    days = (terms.filter(F.col("term_start_date") < F.col("effective_end_date"))
            .select("account_id", "product_name", change.alias("c"))
            .groupBy("account_id", "product_name", F.col("c.day").alias("effective_end_date"))
            .agg(F.sum("c.change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("account_id", "product_name").orderBy("effective_end_date"))
    return days.withColumn("running", running).filter("running > 0").select(
        "account_id", "product_name", "effective_end_date", F.lit(True).alias("secured"))


def renewal_calendar(terms: DataFrame, fx: DataFrame, health: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """ARR active on as_of by the month in which its contract ends and the account's renewal risk.

    ARR is secured when another term of the same account and product covers
    the day on which the contract ends.
    """
    key = ["account_id", "product_name", "effective_end_date"]
    ending = active_lines(terms, fx, as_of).groupBy(key).agg(F.sum("arr_usd_line").alias("arr_usd"))
    known = ending.join(_covered_days(terms), key, "left").join(health.select("account_id", "renewal_risk"), "account_id", "left")
    zero = F.lit(0).cast("decimal(38,8)")
    return known.groupBy(F.trunc("effective_end_date", "month").alias("end_month"), "renewal_risk").agg(
        F.countDistinct("account_id").alias("accounts"),
        F.coalesce(F.sum("arr_usd"), zero).alias("ending_arr_usd"),
        F.coalesce(F.sum(F.when(F.col("secured"), F.col("arr_usd"))), zero).alias("secured_arr_usd"))


def arr_cohort_retention(terms: DataFrame, fx: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Net revenue retention of each start cohort at every month-end after its quarter.

    An account belongs to the quarter of its first term. Opening ARR (on the
    quarter's last day) and ending ARR both take the latest rate on or before
    the month-end, so exchange rates alone move nothing.
    """
    cohorts = terms.groupBy("account_id").agg(F.trunc(F.min("term_start_date"), "quarter").alias("cohort_quarter"))
    first, last = F.add_months("cohort_quarter", 3), F.trunc(F.lit(as_of), "month")
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    opening_day = F.date_sub(F.add_months("cohort_quarter", 3), 1)
    lines = (terms.filter(F.col("arr").isNotNull()).join(cohorts, "account_id")
             .select("*", F.explode(months).alias("month")).withColumn("month_end", F.last_day("month"))
             .filter((F.col("month_end") <= F.lit(as_of)) & (active_on(opening_day) | active_on(F.col("month_end")))))
    held = lines.groupBy("cohort_quarter", "month_end", "account_id", "currency").agg(
        *[F.coalesce(F.sum(F.when(active_on(day), F.col("arr"))), F.lit(0)).cast("decimal(25,2)").alias(name)
          for name, day in (("opening", opening_day), ("ending", F.col("month_end")))])
    priced = fxops.with_rate_asof(held, fx, "month_end")
    accounts = priced.filter(F.col("fx_rate").isNotNull()).groupBy("cohort_quarter", "month_end", "account_id").agg(
        *[F.sum(fxops.usd(name, "fx_rate")).alias(f"{name}_arr_usd") for name in ("opening", "ending")])
    return (accounts.filter("opening_arr_usd > 0").groupBy("cohort_quarter", "month_end")
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("opening_arr_usd").alias("opening_arr_usd"),
                 F.sum("ending_arr_usd").alias("ending_arr_usd"))
            .withColumn("months_since", F.months_between("month_end", opening_day).cast("int"))
            .withColumn("nrr", double_ratio("ending_arr_usd", "opening_arr_usd")))

"""Where two views of the same revenue disagree: deals against billed terms, and three ways to count ARR."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.operators import fx as fxops
from revlens.operators.terms import active_on


def crm_billing_reconciliation(opps: DataFrame, subs: DataFrame) -> DataFrame:
    """Every billed term with the deal it names, and every won deal that no term names, each with one status.

    Terms without a link are not part of the join, where they would all meet in
    one task.
    """
    deals = opps.select("opportunity_id", F.col("account_id").alias("deal_account"), "amount", F.col("currency").alias("amount_currency"), "is_won",
                        F.lit(True).alias("known"))
    terms = subs.select("subscription_id", F.col("source_opportunity_id").alias("opportunity_id"), "account_id", "arr",
                        F.col("currency").alias("arr_currency"))
    unlinked = terms.filter(F.col("opportunity_id").isNull()).withColumn("status", F.lit("no_deal"))
    same_account = F.coalesce(F.col("account_id") == F.col("deal_account"), F.lit(False))
    linked = terms.filter(F.col("opportunity_id").isNotNull()).join(deals, "opportunity_id", "left").withColumn(
        "status", F.when(F.col("known").isNull(), "unknown_deal").when(~F.col("is_won"), "not_won").when(~same_account, "other_account")
        .otherwise("matched"))
    named = terms.filter(F.col("opportunity_id").isNotNull()).select("opportunity_id")
    unbilled = deals.filter("is_won").join(named, "opportunity_id", "left_anti").withColumn("status", F.lit("not_billed"))
    columns = ["subscription_id", "opportunity_id", "status", "arr", "arr_currency", "amount", "amount_currency"]
    return linked.select(columns).unionByName(unlinked.drop("account_id"), allowMissingColumns=True).unionByName(
        unbilled.select("opportunity_id", "status", "amount", "amount_currency"), allowMissingColumns=True)


def arr_reconciliation(terms: DataFrame, fx: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Every term that billing status, plain contract dates and signed terms do not count alike, with the reason.

    The signed sum less the sum of another rule is the difference between the
    two ARR totals. Terms without a rate on as_of stay, with a NULL amount.
    """
    started = F.col("term_start_date") <= F.lit(as_of)
    rules = {"by_status": F.col("status") == "Active", "by_dates": started & (F.lit(as_of) < F.col("term_end_date")), "signed": active_on(as_of)}
    judged = terms.select("*", *[F.coalesce(rule, F.lit(False)).alias(name) for name, rule in rules.items()])
    differing = judged.filter("by_status <> by_dates or by_dates <> signed")
    reason = (F.when(F.col("signed"), "status_not_active").when(F.col("by_dates"), "replaced").when(~started, "not_started")
              .when(F.col("term_end_date").isNull(), "no_end_date").otherwise("ended"))
    return fxops.fx_convert_spot(differing.withColumn("reason", reason), fx, as_of, "arr", "arr_usd")

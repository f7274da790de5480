"""Churn forecast: which billing accounts will have cancelled some time after a date.

Accounts are described by a few categories known on the date: when their last
contract ends, how long they have been customers, how many lines they have, how
their usage moves and which segment they belong to. The training accounts
therefore collapse into counts per combination, a table whose size does not
depend on the number of accounts, and a logistic model is fitted on those
counts. Equal counts give equal probabilities, however the data is partitioned.

A date's description holds nothing dated later. The end of a term active on the
date is its contract end, for a successor that starts later is not known yet.
Health scores are left out: extracts deliver past months long afterwards, so
what was known on a past date cannot be told from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.functions import clean_text
from revlens.operators import fx as fxops
from revlens.operators.outlook import KEY, held_terms, usage_fell
from revlens.session import materialize

TRAITS = ("contract_end", "tenure", "lines", "usage", "segment")


def training_dates(on: date, days: int = DEFAULTS.churn_days, months: int = DEFAULTS.churn_training_months) -> list[date]:
    """The last month-ends whose outcome, `days` later, is known on `on`."""
    found, end = [], on - timedelta(days=days) + timedelta(days=1)
    while len(found) < months:
        end = end.replace(day=1) - timedelta(days=1)
        found.append(end)
    return found


def event_months(raw_events: DataFrame) -> DataFrame:
    """Distinct events per account and month. Redeliveries count once, and later ones change no earlier month."""
    return raw_events.groupBy(clean_text("account_id").alias("account_id"), F.to_date(F.trunc("event_ts", "month")).alias("usage_month")).agg(
        F.countDistinct("event_id").alias("event_count"))


def described_accounts(terms: DataFrame, fx: DataFrame, accounts: DataFrame, months: DataFrame, dates: Sequence[date],
                       days: int = DEFAULTS.churn_days) -> DataFrame:
    """Accounts with ARR on each date: their ARR, traits and whether they had cancelled `days` later."""
    lines = fxops.with_rate_asof(held_terms(terms, dates, days), fx, "snapshot_date")
    billed = F.col("held_then") & (F.col("arr") > 0)
    left = F.max(F.when(billed, F.datediff("term_end_date", "snapshot_date")))
    held = lines.groupBy(KEY).agg(
        F.sum(F.when(F.col("held_then"), fxops.usd("arr", "fx_rate"))).alias("arr_usd"), left.alias("left"), F.count_if(billed).alias("n_lines"),
        (~F.coalesce(F.bool_or(F.col("held_later") & (F.col("arr") > 0)), F.lit(False))).alias("churned")).filter("arr_usd > 0")
    since = terms.groupBy("account_id").agg(F.min("term_start_date").alias("since"))
    segments = accounts.groupBy("account_id").agg(F.min("segment").alias("segment"))
    known = held.join(since, "account_id").join(segments, "account_id", "left").join(usage_fell(months, dates), KEY, "left")
    end = F.when(F.col("left") > days, "later").otherwise(F.floor(F.col("left") * 3 / F.lit(days + 1)).cast("string"))
    return known.select(
        *KEY, "arr_usd", "churned", end.alias("contract_end"),
        F.least(F.floor(F.datediff("snapshot_date", "since") / 365), F.lit(3)).cast("string").alias("tenure"),
        F.least("n_lines", F.lit(3)).cast("string").alias("lines"),
        F.when(F.col("usage_fell"), "fell").otherwise("held").alias("usage"), F.coalesce("segment", F.lit("none")).alias("segment"))


def churn_probability(counted: DataFrame, accounts: DataFrame) -> DataFrame:
    """`accounts` with `p_churn`, learned from `counted`: traits, outcome and number of accounts `n`.

    Where nobody or everybody cancelled there is nothing to tell accounts apart
    by, and all get the share of cancellations, drawn towards one half.
    """
    total, lost = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("churned"), F.col("n"))), F.lit(0))).first()
    if not 0 < lost < total:
        return accounts.withColumn("p_churn", F.lit((lost + 1) / (total + 2)))
    rows = counted.withColumn("label", F.col("churned").cast("double")).coalesce(1).sortWithinPartitions(*TRAITS, "label")
    index = StringIndexer(inputCols=list(TRAITS), outputCols=[f"{c}_at" for c in TRAITS], handleInvalid="keep", stringOrderType="alphabetAsc")
    encode = OneHotEncoder(inputCols=[f"{c}_at" for c in TRAITS], outputCols=[f"{c}_is" for c in TRAITS], dropLast=True)
    gather = VectorAssembler(inputCols=[f"{c}_is" for c in TRAITS], outputCol="features")
    fit = LogisticRegression(weightCol="n", regParam=1.0 / total, standardization=False, maxIter=500, tol=1e-9, family="binomial")
    model = Pipeline(stages=[index, encode, gather, fit]).fit(rows)
    return model.transform(accounts).withColumn("p_churn", vector_to_array("probability")[1])


def churn_forecast(terms: DataFrame, fx: DataFrame, accounts: DataFrame, months: DataFrame, test: date = DEFAULTS.churn_test_date,
                   current: date = DEFAULTS.as_of, days: int = DEFAULTS.churn_days) -> DataFrame:
    """Probability of cancelling within `days` for every billing account on a past date and on the current one.

    Each date has a model of its own, fitted on the dates whose outcome was
    known by then. The past date's outcome is returned beside its forecast.
    """
    learned = {on: training_dates(on, days) for on in (test, current)}
    dates = sorted({d for past in learned.values() for d in past} | set(learned))
    described = materialize(described_accounts(terms, fx, accounts, months, dates, days), "churn-accounts")
    counts = materialize(described.groupBy("snapshot_date", "churned", *TRAITS).agg(F.count("*").alias("n")), "churn-counts")
    scored = None
    for on, past in learned.items():
        seen = counts.filter(F.col("snapshot_date").isin(past)).groupBy("churned", *TRAITS).agg(F.sum("n").alias("n"))
        part = churn_probability(seen, described.filter(F.col("snapshot_date") == F.lit(on))).select(
            *KEY, "arr_usd", "p_churn", (F.col("p_churn") * F.col("arr_usd").cast("double")).alias("expected_loss_usd"),
            (F.col("churned") if on == test else F.lit(None).cast("boolean")).alias("churned"))
        scored = part if scored is None else scored.unionByName(part)
    return scored

"""Subscription terms: successor clipping and activity on a date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_COLUMNS = [
    "subscription_id", "account_id", "product_name", "arr", "currency", "term_start_date",
    "term_end_date", "status", "replaced_by_subscription_id", "replacement_start_date",
    "effective_end_date",
]


def effective_terms(subs: DataFrame) -> DataFrame:
    """Clip each cleaned term at the start of the successor it links to.

    A left join to the successor (one row per successor id) gives
    replacement_start_date; effective_end_date is that start when it is
    earlier than term_end_date, else term_end_date. A NULL end stays NULL.
    Only one successor ahead is considered; status is ignored.
    """
    succ = (subs.groupBy("subscription_id").agg(F.min("term_start_date").alias("replacement_start_date"))
            .withColumnRenamed("subscription_id", "_succ_id"))
    # Most terms have no successor: each gets a key of its own that matches nothing, so they spread over all tasks.
    link = F.coalesce("replaced_by_subscription_id", F.concat(F.lit("\x00"), "subscription_id"))
    j = subs.join(succ, link == F.col("_succ_id"), "left")
    end = (F.when(F.col("term_end_date").isNull(), None)
           .when(F.col("replacement_start_date") < F.col("term_end_date"), F.col("replacement_start_date"))
           .otherwise(F.col("term_end_date")))
    return j.withColumn("effective_end_date", end).select(*TERM_COLUMNS)


def active_on(d) -> Column:
    """Half-open activity: term_start_date <= d < effective_end_date."""
    d = F.lit(d) if not isinstance(d, Column) else d
    return (F.col("term_start_date") <= d) & (d < F.col("effective_end_date"))

"""How growth deals move: days spent in each stage, and each quarter's change in open deals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.config import DEFAULTS, GROWTH_TYPES, OPEN_STAGES
from revlens.functions import utc_date
from revlens.operators import fx as fxops


def _growth_deals(deals: DataFrame) -> DataFrame:
    return deals.filter(F.coalesce("is_commercial_account", F.lit(False)) & F.col("opportunity_type").isin(list(GROWTH_TYPES)))


def stage_stays(deals: DataFrame, history: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Days that each growth deal spent in each open stage, all its stays together.

    A stay runs from a move into the stage to the deal's next move, or to the
    day the deal closed or the report is made; later moves do not count. Adds
    `entered` (day of the first move into the stage) and `still_in_stage` (the
    deal is open and its last move led there).
    """
    closed = F.col("state_closed_date") <= F.lit(as_of)
    watched = _growth_deals(deals).select(
        "opportunity_id", "account_id", F.when(closed, F.col("state_closed_date")).otherwise(F.lit(as_of)).alias("until"),
        F.coalesce(~closed, F.lit(True)).alias("is_open"))
    moves = history.select("opportunity_id", "history_id", "to_stage", "changed_at").distinct()
    seen = moves.join(watched, "opportunity_id").filter(utc_date("changed_at") <= F.col("until"))
    following = F.lead("changed_at").over(Window.partitionBy("opportunity_id").orderBy("changed_at", "history_id"))
    stays = seen.withColumn("next_at", following).filter(F.col("to_stage").isin(list(OPEN_STAGES)))
    end = F.coalesce(utc_date("next_at"), F.col("until"))
    return stays.groupBy("opportunity_id", "account_id", F.col("to_stage").alias("stage_name")).agg(
        F.sum(F.datediff(end, utc_date("changed_at"))).alias("days"), F.min(utc_date("changed_at")).alias("entered"),
        F.max(F.col("is_open") & F.col("next_at").isNull()).alias("still_in_stage"))


def pipeline_velocity(stays: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mean and median days per segment, stage and quarter of entry, with the deals that are still there.

    The median counts whole days by value, of which there are few however many
    deals a group has.
    """
    segments = accounts.groupBy("account_id").agg(F.min("segment").alias("segment"))
    return stays.join(segments, "account_id", "left").groupBy(
        "segment", F.trunc("entered", "quarter").alias("entry_quarter"), "stage_name").agg(
        F.count(F.lit(1)).alias("deals"), F.avg("days").alias("avg_days"), F.percentile("days", 0.5).alias("median_days"),
        F.count_if("still_in_stage").alias("still_in_stage"))


def open_deals_bridge(deals: DataFrame, fx: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Per quarter: open growth deals at its start, created, won, lost and open at its end, by count and USD value.

    Every figure of a quarter is converted at the rates of its last day, so a
    row adds up; the opening value differs from the previous ending value by the
    change in rates. Deals are summed per quarter and currency before anything
    is carried forward, so the series costs the same however long deals stay open.
    """
    known = _growth_deals(deals).filter(F.col("created_date") <= F.lit(as_of))
    closed = F.when(F.col("state_closed_date").isNotNull(), F.greatest("state_closed_date", "created_date"))
    value = F.when(F.col("is_monetary_valid"), F.col("amount")).otherwise(F.lit(0)).cast("decimal(18,2)")
    result = F.when(closed <= F.lit(as_of), F.struct(closed.alias("day"), F.when(F.col("is_won"), "won").otherwise("lost").alias("kind")))
    changes = known.select("currency", value.alias("value"), F.explode(F.array_compact(F.array(
        F.struct(F.col("created_date").alias("day"), F.lit("created").alias("kind")), result))).alias("c"))
    kinds = ("created", "won", "lost")
    per_quarter = changes.groupBy("currency", F.trunc("c.day", "quarter").alias("quarter_start")).agg(
        *[F.count_if(F.col("c.kind") == k).alias(f"{k}_deals") for k in kinds],
        *[F.coalesce(F.sum(F.when(F.col("c.kind") == k, F.col("value"))), F.lit(0)).cast("decimal(24,2)").alias(f"{k}_value") for k in kinds])

    # From here on there is one row per currency and quarter.
    last = F.trunc(F.lit(as_of), "quarter")
    grid = per_quarter.groupBy("currency").agg(F.min("quarter_start").alias("first")).select(
        F.col("currency").alias("of"), F.explode(F.sequence("first", last, F.expr("interval 3 months"))).alias("quarter"))
    met = F.col("currency").eqNullSafe(F.col("of")) & (F.col("quarter_start") == F.col("quarter"))
    full = grid.join(per_quarter, met, "left").select(
        F.col("of").alias("currency"), F.col("quarter").alias("quarter_start"),
        F.least(F.last_day(F.add_months("quarter", 2)), F.lit(as_of)).alias("quarter_end"),
        *[F.coalesce(f"{k}_{unit}", F.lit(0)).cast(t).alias(f"{k}_{unit}") for k in kinds for unit, t in (("deals", "bigint"), ("value", "decimal(24,2)"))])
    so_far = Window.partitionBy("currency").orderBy("quarter_start")
    for unit, t in (("deals", "bigint"), ("value", "decimal(24,2)")):
        change = F.col(f"created_{unit}") - F.col(f"won_{unit}") - F.col(f"lost_{unit}")
        full = full.withColumn(f"ending_{unit}", F.sum(change).over(so_far).cast(t)).withColumn(
            f"opening_{unit}", (F.col(f"ending_{unit}") - change).cast(t))
    parts = ("opening", *kinds, "ending")
    valued = fxops.with_rate_asof(full, fx, "quarter_end", "currency")
    usd = [F.sum(F.coalesce(fxops.usd(f"{k}_value", "fx_rate"), F.lit(0))).cast("decimal(38,8)").alias(f"{k}_usd") for k in parts]
    return valued.groupBy("quarter_start", "quarter_end").agg(*usd, *[F.sum(f"{k}_deals").alias(f"{k}_deals") for k in parts]).orderBy("quarter_start")

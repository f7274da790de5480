"""The deal fact and the funnel metrics built on it.

Stage history is reduced once per deal by a single hash aggregate that yields
the first closing move, the latest move on or before the cut-off and the
number of moves (`min_by` / `max_by` over (changed_at, history_id)), so the
history table is shuffled once however many of these the caller needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import CLOSING_STAGES, DEFAULT_STAGE, DEFAULTS, EXPANSION, GROWTH_TYPES, NEW_BUSINESS, OPEN_STAGES
from revlens.functions import double_ratio, one_row, utc_date
from revlens.operators import fx as fxops

DEAL_COLUMNS = [
    "opportunity_id", "account_id", "owner_user_id", "opportunity_type", "amount", "currency", "created_date", "close_date",
    "stage_name", "is_closed", "is_won", "lead_source", "is_monetary_valid",
]


def history_summary(history: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Per deal: first closing move, latest move dated on or before as_of, and move count."""
    order = F.struct("changed_at", "history_id")
    move = F.struct("to_stage", "changed_at")
    closing = F.col("to_stage").isin(list(CLOSING_STAGES))
    seen = utc_date("changed_at") <= F.lit(as_of)
    agg = history.groupBy("opportunity_id").agg(
        F.min_by(move, F.when(closing, order)).alias("fc"),
        F.max_by(move, F.when(seen, order)).alias("la"),
        F.count(F.lit(1)).alias("history_rows"),
    )
    return agg.select(
        "opportunity_id",
        F.col("fc.to_stage").alias("first_close_stage"),
        F.col("fc.changed_at").alias("first_close_at"),
        utc_date("fc.changed_at").alias("first_close_transition_date"),
        F.col("la.to_stage").alias("latest_stage"),
        utc_date("la.changed_at").alias("stage_asof_changed_date"),
        "history_rows",
    )


def first_close_transition(history: DataFrame) -> DataFrame:
    """Each deal's earliest move into a closed stage, by (changed_at, history_id)."""
    order = F.struct("changed_at", "history_id")
    agg = (history.filter(F.col("to_stage").isin(list(CLOSING_STAGES)))
           .groupBy("opportunity_id")
           .agg(F.min_by(F.struct("to_stage", "changed_at"), order).alias("fc")))
    return agg.select("opportunity_id", F.col("fc.to_stage").alias("first_close_stage"),
                      utc_date("fc.changed_at").alias("first_close_transition_date"),
                      F.col("fc.changed_at").alias("first_close_at"))


def _resolved(c_close="close_date", c_created="created_date", c_first="first_close_transition_date"):
    return (F.when(F.col(c_close) >= F.col(c_created), F.col(c_close))
            .when(F.col(c_first).isNotNull(), F.col(c_first)))


def _state_closed(c_close="close_date", c_created="created_date", c_first="first_close_transition_date"):
    return (F.when(F.col(c_first).isNotNull(), F.col(c_first))
            .when(F.col("is_closed") & (F.col(c_close) >= F.col(c_created)), F.col(c_close)))


def _stage_asof():
    return (F.when(F.col("latest_stage").isNotNull(), F.col("latest_stage"))
            .when(F.col("history_rows").isNull() & ~F.col("is_closed"), F.col("stage_name"))
            .otherwise(F.lit(DEFAULT_STAGE)))


def with_history(opps: DataFrame, history: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Deals with first-close, resolved and state close dates and stage as of the cut-off."""
    h = history_summary(history, as_of)
    j = opps.join(h, "opportunity_id", "left")
    return j.select("*", _resolved().alias("resolved_close_date"), _state_closed().alias("state_closed_date"),
                    _stage_asof().alias("stage_asof"))


def resolve_close_dates(opps: DataFrame, history: DataFrame) -> DataFrame:
    """Period date (CRM date first) and openness date (history first) per deal."""
    fc = first_close_transition(history).select("opportunity_id", "first_close_transition_date")
    j = opps.join(fc, "opportunity_id", "left")
    return j.select("opportunity_id", "created_date", "close_date", "is_closed", "first_close_transition_date",
                    _resolved().alias("resolved_close_date"), _state_closed().alias("state_closed_date"))


def stage_asof(opps: DataFrame, history: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Each deal's stage on the cut-off, with fallbacks for deals lacking visible history."""
    return with_history(opps, history, as_of).select("opportunity_id", "stage_asof", "stage_asof_changed_date")


def _with_rate_on(df: DataFrame, fx: DataFrame, on: date) -> DataFrame:
    r = fxops.rates_on(fx, [on]).select(F.col("currency").alias("_cur"), F.col("rate_to_usd").alias("_rate_asof"))
    return df.join(r, F.col("currency") == F.col("_cur"), "left").drop("_cur")


def opportunity_amount_usd_asof(opps: DataFrame, fx: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Every deal with its amount at the rate dated exactly as_of (valid amounts only)."""
    j = _with_rate_on(opps, fx, as_of)
    return j.select("opportunity_id", "currency", "amount",
                    F.when(F.col("is_monetary_valid"), fxops.usd("amount", "_rate_asof")).alias("amount_usd_asof"))


def _with_close_usd(df: DataFrame, fx: DataFrame) -> DataFrame:
    j = fxops.with_rate_asof(df, fx, "resolved_close_date", "currency", prefix="_close")
    usd = F.when(F.col("is_monetary_valid") & F.col("resolved_close_date").isNotNull(), fxops.usd("amount", "_close_rate"))
    return j.select(*df.columns, usd.alias("amount_usd_at_close"))


def opportunity_amount_usd_at_close(opps: DataFrame, history: DataFrame, fx: DataFrame) -> DataFrame:
    """Every deal with its amount at the latest rate on or before its resolved close date."""
    d = resolve_close_dates(opps, history).select("opportunity_id", "resolved_close_date")
    j = _with_close_usd(opps.join(d, "opportunity_id", "left"), fx)
    return j.select("opportunity_id", "resolved_close_date", "amount", "amount_usd_at_close")


def deal_states(opps: DataFrame, accounts: DataFrame, history: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Deals of known accounts with flags, close dates and stage: the deal fact without USD amounts."""
    acc = accounts.select("account_id", "is_commercial_account", "is_internal_test",
                          F.col("is_deleted").alias("account_is_deleted"))
    return with_history(opps.select(*DEAL_COLUMNS).join(acc, "account_id"), history, as_of)


def enrich_opportunities(opps: DataFrame, accounts: DataFrame, history: DataFrame, fx: DataFrame,
                         as_of: date = DEFAULTS.as_of) -> DataFrame:
    """The deal fact: deals of known accounts with flags, close dates, stage and USD amounts."""
    d = deal_states(opps, accounts, history, as_of)
    r = _with_rate_on(d, fx, as_of)
    d = r.select(*d.columns, F.when(F.col("is_monetary_valid"), fxops.usd("amount", "_rate_asof")).alias("amount_usd_asof"))
    d = _with_close_usd(d, fx)
    return d.select(*DEAL_COLUMNS, "is_commercial_account", "is_internal_test", "account_is_deleted",
                    "first_close_stage", "first_close_transition_date", "resolved_close_date", "state_closed_date",
                    "stage_asof", "stage_asof_changed_date", "amount_usd_asof", "amount_usd_at_close")


def _commercial():
    return F.coalesce(F.col("is_commercial_account"), F.lit(False))


def open_opportunities(enriched: DataFrame, as_of: date = DEFAULTS.as_of,
                       types: Sequence[str] = GROWTH_TYPES) -> DataFrame:
    """Commercial growth deals created by as_of and not closed by then."""
    return enriched.filter(_is_open(as_of, types))


def _is_open(as_of, types=GROWTH_TYPES):
    return (_commercial() & F.col("opportunity_type").isin(list(types)) & (F.col("created_date") <= F.lit(as_of))
            & (F.col("state_closed_date").isNull() | (F.col("state_closed_date") > F.lit(as_of))))


def _in_window(c, start, end):
    return F.col(c).between(F.lit(start), F.lit(end))


def _is_booking(start, end):
    return (_commercial() & (F.col("opportunity_type") == NEW_BUSINESS) & F.col("is_won")
            & F.col("is_monetary_valid") & _in_window("resolved_close_date", start, end))


def _is_decision(start, end):
    return (_commercial() & (F.col("opportunity_type") == NEW_BUSINESS) & F.col("is_closed")
            & _in_window("resolved_close_date", start, end))


def bookings_won(enriched: DataFrame, start: date = DEFAULTS.bookings_window[0],
                 end: date = DEFAULTS.bookings_window[1]) -> DataFrame:
    """USD New Business won in [start, end] by resolved close date."""
    won = enriched.filter(_is_booking(start, end))
    return won.agg(F.sum("amount_usd_at_close").alias("new_business_won_usd"),
                   F.count(F.lit(1)).alias("won_deals")).select(
        F.lit(start).alias("window_start"), F.lit(end).alias("window_end"), "new_business_won_usd", "won_deals")


def win_rate(enriched: DataFrame, start: date = DEFAULTS.win_rate_window[0],
             end: date = DEFAULTS.win_rate_window[1]) -> DataFrame:
    """New Business wins over closed decisions in [start, end], by count."""
    dec = enriched.filter(_is_decision(start, end))
    return dec.agg(F.count_if(F.col("is_won")).alias("wins"), F.count(F.lit(1)).alias("decisions")).select(
        F.lit(start).alias("window_start"), F.lit(end).alias("window_end"), "wins", "decisions",
        double_ratio("wins", "decisions").alias("win_rate"))


def open_deal_value(enriched: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """One row: open growth pipeline in USD, valued deals and all open deals."""
    o = open_opportunities(enriched, as_of)
    return o.agg(F.sum("amount_usd_asof").alias("open_pipeline_usd"),
                 F.count_if(F.col("is_monetary_valid")).alias("valued_open_opportunities"),
                 F.count(F.lit(1)).alias("open_opportunities")).select(
        F.lit(as_of).alias("as_of"), "open_pipeline_usd", "valued_open_opportunities", "open_opportunities")


def open_deals_by_stage(enriched: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Open growth pipeline per stage on the cut-off, ordered by funnel position."""
    o = open_opportunities(enriched, as_of)
    order = F.lit(99)
    for i, s in reversed(list(enumerate(OPEN_STAGES, start=1))):
        order = F.when(F.col("stage_asof") == s, F.lit(i)).otherwise(order)
    zero = F.lit(0).cast("decimal(31,8)")
    valued = F.when(F.col("is_monetary_valid"), F.coalesce("amount_usd_asof", zero)).otherwise(zero)

    def typed(t):
        return F.when(F.col("opportunity_type") == t, valued).otherwise(zero)

    return (o.groupBy("stage_asof")
            .agg(F.count(F.lit(1)).alias("opportunity_count"), F.sum(valued).alias("pipeline_usd"),
                 F.sum(typed(NEW_BUSINESS)).alias("new_business_pipeline_usd"),
                 F.sum(typed(EXPANSION)).alias("expansion_pipeline_usd"))
            .withColumn("stage_order", order)
            .orderBy("stage_order", "stage_asof"))


def headline_metrics(active: DataFrame, enriched: DataFrame, as_of: date = DEFAULTS.as_of,
                     bookings_window: tuple[date, date] = DEFAULTS.bookings_window,
                     win_rate_window: tuple[date, date] = DEFAULTS.win_rate_window) -> DataFrame:
    """One executive row from active ARR and one pass over the deal fact, money rounded half up to cents."""
    cents = "decimal(38,2)"
    booked, decided, still_open = _is_booking(*bookings_window), _is_decision(*win_rate_window), _is_open(as_of)
    funnel = enriched.agg(
        F.sum(F.when(booked, F.col("amount_usd_at_close"))).alias("new_business_won_usd"),
        F.count_if(decided & F.col("is_won")).alias("wins"), F.count_if(decided).alias("decisions"),
        F.sum(F.when(still_open, F.col("amount_usd_asof"))).alias("open_pipeline_usd"),
        F.count_if(still_open & F.col("is_monetary_valid")).alias("valued_open_opportunities"),
        F.count_if(still_open).alias("open_opportunities")).withColumn("win_rate", double_ratio("wins", "decisions"))
    row = one_row(active.select("active_arr_usd", "active_accounts"), funnel)
    return row.select(
        F.lit(as_of).alias("as_of_date"),
        F.round("active_arr_usd", 2).cast(cents).alias("active_arr_usd"),
        F.col("active_accounts").alias("active_customer_accounts"),
        F.round("new_business_won_usd", 2).cast(cents).alias("q2_new_business_won_usd"),
        F.col("wins").alias("ttm_new_business_wins"),
        F.col("decisions").alias("ttm_new_business_decisions"),
        F.col("win_rate").alias("ttm_new_business_win_rate"),
        F.round("open_pipeline_usd", 2).cast(cents).alias("open_growth_pipeline_usd"),
        "valued_open_opportunities", "open_opportunities",
        F.lit(None).cast("double").alias("pipeline_coverage"),
        F.lit("no bookings target was supplied, so coverage is not computed").alias("pipeline_coverage_note"),
    )


def owner_results(enriched: DataFrame, as_of: date = DEFAULTS.as_of,
                  bookings_window: tuple[date, date] = DEFAULTS.bookings_window,
                  win_rate_window: tuple[date, date] = DEFAULTS.win_rate_window) -> DataFrame:
    """Bookings, decisions and open growth deals of every deal owner."""
    booked, decided, still_open = _is_booking(*bookings_window), _is_decision(*win_rate_window), _is_open(as_of)
    return enriched.where("owner_user_id is not null").groupBy("owner_user_id").agg(
        F.sum(F.when(booked, F.col("amount_usd_at_close"))).alias("new_business_won_usd"),
        F.count_if(decided & F.col("is_won")).alias("wins"), F.count_if(decided).alias("decisions"),
        F.sum(F.when(still_open, F.col("amount_usd_asof"))).alias("open_pipeline_usd"),
        F.count_if(still_open).alias("open_deals"))


def sales_cycle_days(enriched: DataFrame, start: date = DEFAULTS.win_rate_window[0],
                     end: date = DEFAULTS.win_rate_window[1]) -> DataFrame:
    """Mean and median days from creation to close of won New Business in [start, end]."""
    won = enriched.filter(_commercial() & (F.col("opportunity_type") == NEW_BUSINESS) & F.col("is_won")
                          & F.col("is_closed") & _in_window("resolved_close_date", start, end))
    days = F.datediff("resolved_close_date", "created_date")
    return won.agg(F.count(F.lit(1)).alias("won_deals"), F.avg(days).alias("avg_cycle_days"),
                   F.median(days).alias("median_cycle_days")).select(
        F.lit(start).alias("window_start"), F.lit(end).alias("window_end"), "won_deals",
        "avg_cycle_days", F.col("median_cycle_days").cast("double").alias("median_cycle_days"))


def stage_conversion_rates(deals: DataFrame, history: DataFrame) -> DataFrame:
    """Share of growth deals reaching each open stage that later reach a more advanced one.

    Per deal and stage number, the first entry time and the last time of a
    move into a higher stage other than Closed Lost are both plain
    aggregates, so no pair of moves is ever formed.
    """
    h = history.join(deals.select("opportunity_id"), "opportunity_id", "left_semi")
    num = F.substring(F.col("to_stage"), 1, 1)
    h = h.withColumn("stage_no", F.when(num.rlike("^[0-9]$"), num.cast("int")))
    entered = (h.filter(F.col("stage_no").between(1, 4))
               .groupBy("opportunity_id", "stage_no").agg(F.min("changed_at").alias("first_in")))
    advancing = h.filter(F.col("to_stage") != "6-Closed Lost").select(
        "opportunity_id", F.col("stage_no").alias("adv_no"), F.col("changed_at").alias("adv_at"))
    # latest advancing move per deal above each stage number: a per-deal max over moves of higher stages
    below = F.sequence(F.lit(1), F.least(F.col("adv_no") - 1, F.lit(4)))
    best = (advancing.filter(F.col("adv_no") >= 2)
            .select("opportunity_id", F.explode(below).alias("stage_no"), "adv_at")
            .groupBy("opportunity_id", "stage_no").agg(F.max("adv_at").alias("last_adv")))
    j = entered.join(best, ["opportunity_id", "stage_no"], "left")
    conv = (j.groupBy("stage_no")
            .agg(F.count(F.lit(1)).alias("reached"),
                 F.count_if(F.col("last_adv") > F.col("first_in")).alias("converted")))
    spark = deals.sparkSession
    stages = spark.createDataFrame([(i, s) for i, s in enumerate(OPEN_STAGES, start=1)], "stage_no int, stage_name string")
    return (stages.join(conv, "stage_no", "left")
            .select("stage_name", F.coalesce("reached", F.lit(0)).alias("reached"),
                    F.coalesce("converted", F.lit(0)).alias("converted"),
                    double_ratio("converted", "reached").alias("conversion_rate"))
            .orderBy("stage_name"))


def bookings_coverage(pipeline: DataFrame, targets: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Open growth pipeline over the bookings target of the first quarter after as_of.

    Coverage is NULL, with a note, where that quarter has no target yet.
    """
    months = as_of.year * 12 + (as_of.month - 1) // 3 * 3 + 3
    start = date(months // 12, months % 12 + 1, 1)
    target = targets.filter(F.col("quarter_start") == F.lit(start)).agg(F.max("target_usd").alias("bookings_target_usd"))
    return one_row(pipeline.select("open_pipeline_usd"), target).select(
        F.lit(start).alias("quarter_start"), F.last_day(F.add_months(F.lit(start), 2)).alias("quarter_end"),
        "open_pipeline_usd", "bookings_target_usd",
        double_ratio("open_pipeline_usd", "bookings_target_usd").alias("pipeline_coverage"),
        F.when(F.col("bookings_target_usd").isNull(), F.lit("the quarter has no bookings target yet")).alias("note"))

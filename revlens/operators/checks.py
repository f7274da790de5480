"""Table contracts: invariants of the staged tables, each returned as a violation count.

A count of zero passes. `contract_report` gathers every check, and
`enforce_contracts` raises once, listing every failed check, after all of
them have been reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS, LOST_STAGE, WON_STAGE
from revlens.functions import clean_text, one_row, utc_date


def _check(df: DataFrame, name: str, violations) -> DataFrame:
    return df.agg(F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")


def _union(rows: Sequence[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def blank_count(key: str):
    """Violation count expression: key NULL or empty after trimming."""
    k = clean_text(key)
    return F.count_if(k.isNull() | (F.length(k) == 0))


def surplus_count(keys: Sequence[str]):
    """Violation count expression: rows minus distinct non-NULL keys."""
    return F.count(F.lit(1)) - F.countDistinct(*[F.col(k) for k in keys])


def table_checks(df: DataFrame, checks: dict) -> DataFrame:
    """Several checks of one table from a single aggregate (one scan), one row per check."""
    names = list(checks)
    agg = df.agg(*[F.coalesce(checks[n], F.lit(0)).cast("bigint").alias(f"c{i}") for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, violations)")


def check_not_blank(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows whose key is NULL or empty after trimming."""
    k = clean_text(key)
    return _check(df, name, F.count_if(k.isNull() | (F.length(k) == 0)))


def check_unique(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows minus distinct non-NULL keys, so a NULL key part is a violation."""
    return _check(df, name, F.count(F.lit(1)) - F.countDistinct(*keys))


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_col: str, name: str,
                      nullable: bool = False) -> DataFrame:
    """Child rows whose reference matches no parent key; NULL counts unless `nullable`.

    Child references are counted per distinct value first (partial
    aggregation on the map side), so a hot reference - one account behind a
    large share of events - becomes a single row before the anti join, and
    the shuffle carries distinct keys instead of every child row.
    """
    p = parent.select(F.col(parent_col).alias("_pk")).distinct()
    c = child.groupBy(F.col(col).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
    if nullable:
        c = c.filter(F.col("_fk").isNotNull())
    orphans = c.join(p, F.col("_fk") == F.col("_pk"), "left_anti")
    return _check(orphans, name, F.sum("_n"))


def check_value_range(df: DataFrame, predicate, name: str) -> DataFrame:
    """Rows where `predicate` (the violation) is true."""
    return _check(df, name, F.count_if(predicate))


def check_valid_interval(terms: DataFrame) -> DataFrame:
    return check_value_range(terms, F.col("effective_end_date") <= F.col("term_start_date"),
                             "subscription_valid_effective_interval")


def check_no_overlap(terms: DataFrame, keys: Sequence[str] = ("account_id", "product_name")) -> DataFrame:
    """Unordered pairs of distinct terms of one account and product that overlap.

    Two terms overlap when each starts before the other's effective end; a
    NULL end overlaps nothing. Pairs of proper intervals are counted without
    forming them: within each key, start and end points are swept in date
    order (an end before a start on the same day, so touching terms do not
    overlap) and each start adds the number of terms still open. The window
    is partitioned by key and ordered, so a hot key streams through one sort
    instead of being paired with itself. A term whose effective end is not
    after its start (a successor that starts earlier) can still overlap a
    proper term that spans it; those rare terms are joined to the proper
    terms of their key.
    """
    from pyspark.sql.window import Window
    t = terms.filter(F.col("effective_end_date").isNotNull() & F.col("term_start_date").isNotNull())
    proper = t.filter(F.col("effective_end_date") > F.col("term_start_date"))
    inverted = t.filter(F.col("effective_end_date") <= F.col("term_start_date"))
    starts = proper.select(*keys, F.col("term_start_date").alias("d"), F.lit(1).alias("kind"), "subscription_id")
    ends = proper.select(*keys, F.col("effective_end_date").alias("d"), F.lit(0).alias("kind"), "subscription_id")
    w = (Window.partitionBy(*keys).orderBy("d", "kind", "subscription_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    pts = starts.unionByName(ends).select(
        "kind", (F.coalesce(F.sum("kind").over(w), F.lit(0))
                 - F.coalesce(F.sum(1 - F.col("kind")).over(w), F.lit(0))).alias("open_before"))
    swept = pts.filter(F.col("kind") == 1).agg(F.coalesce(F.sum("open_before"), F.lit(0)).alias("n"))
    a, b = inverted.alias("a"), proper.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [
        F.col("b.term_start_date") < F.col("a.effective_end_date"),
        F.col("a.term_start_date") < F.col("b.effective_end_date"),
        F.col("a.subscription_id") != F.col("b.subscription_id"),
    ]
    spanning = a.join(b, cond).agg(F.count(F.lit(1)).alias("m"))
    total = swept.select(F.col("n").alias("v")).unionByName(spanning.select(F.col("m").alias("v")))
    return _check(total, "no_effective_subscription_overlap", F.sum("v"))


def check_cutoff(events: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    return check_value_range(events, ~F.col("is_future_event") & (utc_date("event_ts") > F.lit(as_of)),
                             "curated_usage_respects_asof")


def check_outcome_flags(opps: DataFrame) -> DataFrame:
    st = F.col("stage_name")
    won_bad = F.col("is_won") & (~F.col("is_closed") | (st != WON_STAGE) | st.isNull())
    lost_bad = F.col("is_closed") & ~F.col("is_won") & ((st != LOST_STAGE) | st.isNull())
    return _union([check_value_range(opps, won_bad, "closed_won_flag_stage_consistency"),
                   check_value_range(opps, lost_bad, "closed_lost_flag_stage_consistency")])


def check_reconciles(accounts: DataFrame, hierarchy: DataFrame, active: DataFrame, terms: DataFrame,
                     as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Unplaced accounts; and headline customers against a recount without rates."""
    from revlens.operators.terms import active_on
    acc = accounts.agg(F.count(F.lit(1)).alias("a"))
    hier = hierarchy.agg(F.count(F.lit(1)).alias("h"))
    placed = one_row(acc, hier).select(F.lit("hierarchy_resolves_every_account").alias("check_name"),
                                        (F.col("a") - F.col("h")).cast("bigint").alias("violations"))
    recount = terms.filter(active_on(as_of)).agg(F.countDistinct("account_id").alias("r"))
    head = active.select(F.col("active_accounts").alias("c"))
    cust = one_row(head, recount).select(
        F.lit("headline_customer_count_matches_arr_accounts").alias("check_name"),
        F.coalesce(F.abs(F.col("c") - F.col("r")), F.lit(0)).cast("bigint").alias("violations"))
    return placed.unionByName(cust)


def contract_report(checks: Sequence[DataFrame]) -> DataFrame:
    """Every check with expected 0, its actual count and pass/fail, sorted by name."""
    return (_union(checks)
            .select("check_name", F.lit(0).cast("bigint").alias("expected"), F.col("violations").alias("actual"))
            .withColumn("status", F.when(F.col("actual") == F.col("expected"), "pass").otherwise("fail"))
            .orderBy("check_name"))


def enforce_contracts(report: DataFrame) -> list:
    """Collect the (small) report and raise once if any check failed."""
    rows = report.collect()
    failed = [r for r in rows if r["status"] != "pass"]
    if failed:
        listing = ", ".join(f"{r['check_name']}={r['actual']}" for r in failed)
        raise AssertionError(f"{len(failed)} table contract(s) failed: {listing}")
    return rows

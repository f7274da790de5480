"""Landed customer-health API responses: cursor chains, items and provenance.

An extract is a chain of requests: it starts at `<extract_id>/cursor_001.json`;
after a success the next request is `next_cursor + '.json'`, after an error
response it is the `retry_url`. Items are flattened only from the successful
responses that lie on a chain, with their chain position and array index as
the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import DEFAULTS
from revlens.functions import clean_text


def _is_error():
    """A response with an error or a status other than 200; landed success pages may carry no status."""
    return F.coalesce(F.col("status") != 200, F.lit(False)) | F.col("error").isNotNull()


def response_headers(pages: DataFrame) -> DataFrame:
    """One row per landed response with the request it points to next.

    `dead_end` marks an error response that names no retry.
    """
    nxt = (F.when(_is_error(), F.col("retry_url"))
           .when(F.col("next_cursor").isNotNull(), F.concat(F.col("next_cursor"), F.lit(".json"))))
    status = F.coalesce("status", F.when(~_is_error(), F.lit(200)))
    return pages.select("extract_id", "request", status.alias("status"), "error", "page", nxt.alias("next_request"),
                        (_is_error() & F.col("retry_url").isNull()).alias("dead_end"))


def _linked_headers(pages: DataFrame) -> DataFrame:
    """Headers of first pages and of requests that another response names.

    Stray responses are left out before the headers are grouped by extract.
    """
    heads = response_headers(pages).select("extract_id", "request", "status", "next_request", "dead_end")
    first = F.col("request") == F.concat("extract_id", F.lit("/cursor_001.json"))
    named = heads.where("next_request is not null").select("extract_id", F.col("next_request").alias("request")).distinct()
    return heads.where(first).unionAll(heads.where(~first).join(named, ["extract_id", "request"], "left_semi").select(heads.columns))


CHAIN_SCHEMA = "extract_id string, chain_position int, request string, status int, next_request string"
CHECKED_SCHEMA = CHAIN_SCHEMA + ", chain_complete boolean, chain_problem string"
CHAIN_SCHEMA_COLUMNS = ["extract_id", "chain_position", "request", "status", "next_request"]


def _chain_walker(max_requests: int, strict: bool = True):
    """Per-extract walk over that extract's response headers (request -> next request).

    Strict walks raise on a broken chain; lenient walks return the requests
    walked so far, marked incomplete, with the problem stated.
    """
    import pandas as pd

    def walk(headers: "pd.DataFrame") -> "pd.DataFrame":
        extract = headers["extract_id"].iloc[0]
        nxt = dict(zip(headers["request"], headers["next_request"]))
        status = dict(zip(headers["request"], headers["status"]))
        dead_end = dict(zip(headers["request"], headers["dead_end"]))
        rows, cur, pos, problem = [], f"{extract}/cursor_001.json", 1, None
        while cur is not None:
            if pos > max_requests:
                problem = f"health extract {extract} needs more than {max_requests} requests"
            elif cur not in nxt:
                problem = f"health extract {extract} names request {cur}, which was never landed"
            if problem:
                if strict:
                    raise RuntimeError(problem)
                break
            follow = nxt[cur] if isinstance(nxt[cur], str) else None
            rows.append((extract, pos, cur, None if pd.isna(status[cur]) else int(status[cur]), follow))
            if dead_end[cur]:
                problem = f"health extract {extract} got an error for request {cur} and no address to retry"
                if strict:
                    raise RuntimeError(problem)
            cur, pos = follow, pos + 1
        cols = ["extract_id", "chain_position", "request", "status", "next_request"]
        out = pd.DataFrame(rows, columns=cols).astype({"status": "Int32"})
        if not strict:
            out["chain_complete"] = problem is None
            out["chain_problem"] = problem
        return out

    return walk


def resolve_cursor_chain(pages: DataFrame, max_requests: int = DEFAULTS.max_requests) -> DataFrame:
    """One row per request on each extract's chain, in chain order.

    Columns: extract_id, chain_position (1-based), request, status,
    next_request. Responses off every chain are ignored. A chain longer than
    `max_requests`, one naming a request that was never landed, or one whose
    error response names no retry fails the job when it runs.

    Chains are independent, so the walk runs per extract over the headers of
    its linked responses only, never their results.
    """
    return _linked_headers(pages).groupBy("extract_id").applyInPandas(_chain_walker(max_requests), CHAIN_SCHEMA)


def check_cursor_chains(pages: DataFrame, max_requests: int = DEFAULTS.max_requests) -> DataFrame:
    """Like `resolve_cursor_chain`, but a broken chain is reported instead of failing.

    Adds `chain_complete` and `chain_problem`; a broken chain keeps the
    requests walked before the problem so they can still be logged.
    """
    return _linked_headers(pages).groupBy("extract_id").applyInPandas(_chain_walker(max_requests, strict=False), CHECKED_SCHEMA)


def flatten_health_pages(pages: DataFrame, chain: DataFrame | None = None,
                         max_requests: int = DEFAULTS.max_requests) -> DataFrame:
    """One row per snapshot item of each successful response on a chain, in order."""
    chain = resolve_cursor_chain(pages, max_requests) if chain is None else chain
    ok = pages.filter(~_is_error()).select("extract_id", "request", "page", "results")
    on_chain = ok.join(chain.select("extract_id", "request", "chain_position"), ["extract_id", "request"])
    return on_chain.select(
        "extract_id", "chain_position",
        F.col("request").alias("source_request"), F.col("page").alias("source_page"),
        F.posexplode("results").alias("item_index", "item"),
    ).select(
        "extract_id", "chain_position", F.col("item_index").cast("int").alias("item_index"),
        "source_request", "source_page",
        "item.snapshot_id", "item.account_id", "item.snapshot_month", "item.health_score",
        "item.csm_user_id", "item.renewal_risk", "item.open_tickets",
    )


def dedupe_health(items: DataFrame) -> DataFrame:
    """One snapshot per snapshot_id: the first received across the chains, trimmed.

    The first received item is the least (extract_id, chain_position,
    item_index); `min_by` over that struct keeps it with a hash aggregate.
    """
    order = F.struct("extract_id", "chain_position", "item_index")
    payload = F.struct("account_id", "snapshot_month", "health_score", "csm_user_id", "renewal_risk",
                       "open_tickets", "source_page", "source_request")
    first = items.groupBy("snapshot_id").agg(F.min_by(payload, order).alias("s")).select("snapshot_id", "s.*")
    return first.select(
        clean_text("snapshot_id").alias("snapshot_id"),
        clean_text("account_id").alias("account_id"),
        "snapshot_month", "health_score",
        clean_text("csm_user_id").alias("csm_user_id"),
        clean_text("renewal_risk").alias("renewal_risk"),
        "open_tickets", "source_page", "source_request",
    )

"""Join rows with values of their group where a few groups may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

LARGEST = 1000           # groups joined by broadcast; any other holds at most a thousandth of the rows


def join_groups(rows: DataFrame, groups: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Inner join of `rows` with `groups`, a table of one row per key.

    `groups` counts each key's rows in `n_rows`, which is not returned. The
    rows of the largest groups stay where they are and meet a broadcast table
    of fixed length; only the others are shuffled on the key. Rows with a NULL
    key are left out.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    groups = materialize(groups, "groups")
    largest = F.broadcast(groups.orderBy(F.desc("n_rows"), *keys).limit(LARGEST))
    others = rows.join(largest, keys, "left_anti").join(groups, keys)
    return rows.join(largest, keys).unionByName(others).drop("n_rows")

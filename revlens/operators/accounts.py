"""Account hierarchy, the account dimension and parent-child ARR views.

The hierarchy is a parent-pointer forest. It is resolved top-down with a
frontier join per level: only the newest level is joined to the child edges.
Edges and each level are checkpointed to the shared checkpoint folder, so the
lineage never grows with depth. The loop ends when a level adds no account;
only that emptiness test returns to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import checkpoint_dir

PATH_SEP = " > "


def _placed(accounts: DataFrame) -> DataFrame:
    """Placed accounts with root, depth and the id path as an array."""
    checkpoint_dir(accounts.sparkSession)
    nodes = accounts.select("account_id", "parent_account_id")
    level = nodes.filter(F.col("parent_account_id").isNull()).select(
        "account_id", F.col("account_id").alias("root_account_id"),
        F.lit(0).alias("hierarchy_depth"), F.array("account_id").alias("path_ids"))
    children = nodes.filter(F.col("parent_account_id").isNotNull()).checkpoint(eager=True)
    levels = [level.checkpoint(eager=True)]
    depth = 0
    while True:
        depth += 1
        f = levels[-1].select(F.col("account_id").alias("parent_account_id"), "root_account_id", "path_ids")
        nxt = (children.join(f, "parent_account_id")
               .filter(~F.array_contains("path_ids", F.col("account_id")))
               .select("account_id", "root_account_id", F.lit(depth).alias("hierarchy_depth"),
                       F.concat("path_ids", F.array("account_id")).alias("path_ids")))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        levels.append(nxt)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def account_hierarchy(accounts: DataFrame) -> DataFrame:
    """Root, depth and ' > '-joined path of every account reachable from a parentless one."""
    p = _placed(accounts)
    return p.select("account_id", "root_account_id", F.col("hierarchy_depth").cast("int").alias("hierarchy_depth"),
                    F.array_join("path_ids", PATH_SEP).alias("hierarchy_path"))


def dim_account(accounts: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Classified accounts with hierarchy columns and parent and root names."""
    names = accounts.groupBy("account_id").agg(F.min("account_name").alias("_name"))
    parent = names.select(F.col("account_id").alias("_pid"), F.col("_name").alias("parent_account_name"))
    root = names.select(F.col("account_id").alias("_rid"), F.col("_name").alias("root_account_name"))
    h = hierarchy.groupBy("account_id").agg(
        F.min_by(F.struct("root_account_id", "hierarchy_depth", "hierarchy_path"), F.col("hierarchy_depth")).alias("h")
    ).select("account_id", "h.*")
    d = (accounts.join(h, "account_id", "left")
         .join(parent, F.coalesce("parent_account_id", F.concat(F.lit("\x00"), "account_id")) == F.col("_pid"), "left")
         .join(root, F.col("root_account_id") == F.col("_rid"), "left"))
    return d.select(
        "account_id", "account_name", "domain", "region", "segment", "industry", "owner_user_id", "is_deleted",
        "parent_account_id", "billing_currency", "is_internal_test", "is_commercial_account", "root_account_id",
        "hierarchy_depth", "hierarchy_path", "parent_account_name", "root_account_name")


def parent_child_arr(accounts: DataFrame, arr: DataFrame) -> DataFrame:
    """One row per child whose parent id names an existing account, with both ARRs (0 if none)."""
    zero = F.lit(0).cast("decimal(38,8)")
    a = arr.select("account_id", "arr_usd")
    parents = accounts.select(F.col("account_id").alias("parent_account_id"),
                              F.col("account_name").alias("parent_account_name"))
    child = accounts.filter(F.col("parent_account_id").isNotNull()).select(
        "parent_account_id", F.col("account_id").alias("child_account_id"),
        F.col("account_name").alias("child_account_name"), F.col("is_deleted").alias("child_is_deleted"))
    e = child.join(parents, "parent_account_id")
    e = (e.join(a.select(F.col("account_id").alias("parent_account_id"), F.col("arr_usd").alias("parent_arr_usd")),
                "parent_account_id", "left")
         .join(a.select(F.col("account_id").alias("child_account_id"), F.col("arr_usd").alias("child_arr_usd")),
               "child_account_id", "left"))
    return e.select("parent_account_id", "parent_account_name", "child_account_id", "child_account_name",
                    F.coalesce("parent_arr_usd", zero).alias("parent_arr_usd"),
                    F.coalesce("child_arr_usd", zero).alias("child_arr_usd"), "child_is_deleted")


def top_relationships(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k edges with the highest parent + child ARR; ties by parent then child id."""
    ranked = edges.withColumn("pair_arr_usd", F.col("parent_arr_usd") + F.col("child_arr_usd"))
    return (ranked.orderBy(F.col("pair_arr_usd").desc(), "parent_account_id", "child_account_id").limit(k)
            .select("parent_account_id", "parent_account_name", "child_account_id", "child_account_name",
                    "parent_arr_usd", "child_arr_usd", "pair_arr_usd"))


def family_arr_rollup(accounts: DataFrame, arr: DataFrame) -> DataFrame:
    """Own ARR and whole-subtree ARR of every placed account.

    Each account adds its own ARR to every ancestor on its path (path length
    is depth + 1), then one aggregate per ancestor sums them: work grows with
    accounts x depth and never pairs unrelated accounts.
    """
    zero = F.lit(0).cast("decimal(38,8)")
    p = _placed(accounts)
    own = (p.join(arr.select("account_id", "arr_usd"), "account_id", "left")
           .withColumn("own_arr_usd", F.coalesce("arr_usd", zero)))
    up = own.select(F.explode("path_ids").alias("ancestor_id"), "own_arr_usd")
    sub = up.groupBy("ancestor_id").agg(F.sum("own_arr_usd").alias("subtree_arr_usd"),
                                        F.count(F.lit(1)).alias("subtree_accounts"))
    return (own.join(sub, own.account_id == sub.ancestor_id)
            .select("account_id", "root_account_id", "own_arr_usd", "subtree_arr_usd", "subtree_accounts"))

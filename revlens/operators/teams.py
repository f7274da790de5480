"""Sales teams along the reporting line, and what they sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import double_ratio
from revlens.session import checkpoint_dir


def team_members(users: DataFrame) -> DataFrame:
    """Every manager with each person of the team once: `manager_user_id`, `user_id`.

    A manager is a known user whom a user names as manager, and belongs to the
    team. Each pass extends only the pairs that the last one found, so lines
    that run in a loop end as soon as they lead to nobody new.
    """
    checkpoint_dir(users.sparkSession)
    known = users.select(F.col("user_id").alias("manager_user_id")).distinct()
    lines = users.select("manager_user_id", "user_id").where("user_id is not null").distinct().join(
        known, "manager_user_id").checkpoint(eager=True)
    managers = lines.select("manager_user_id", F.col("manager_user_id").alias("user_id")).distinct()
    newest = teams = managers.checkpoint(eager=True)
    below = lines.select(F.col("manager_user_id").alias("via"), F.col("user_id").alias("report"))
    while not newest.isEmpty():
        reached = newest.join(below, F.col("user_id") == F.col("via")).select("manager_user_id", F.col("report").alias("user_id"))
        newest = reached.distinct().join(teams, ["manager_user_id", "user_id"], "left_anti").checkpoint(eager=True)
        teams = teams.unionByName(newest)
    return teams


def sales_team_scorecard(users: DataFrame, owner_results: DataFrame) -> DataFrame:
    """Results of every manager's whole team; each owner's deals are summed before the teams are."""
    names = users.groupBy("user_id").agg(F.min("full_name").alias("full_name"))
    sums = ("new_business_won_usd", "wins", "decisions", "open_pipeline_usd", "open_deals")
    totals = team_members(users).join(owner_results, F.col("user_id") == F.col("owner_user_id"), "left").groupBy(
        "manager_user_id").agg(F.count("*").alias("team_size"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    return totals.join(names, F.col("manager_user_id") == F.col("user_id")).withColumn("win_rate", double_ratio("wins", "decisions"))

"""What one customer is: a billing account, a corporate family or a whole connected company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.revenue import classify_arr_movement, retention_rates
from revlens.session import materialize


def _links(accounts: DataFrame) -> DataFrame:
    """Pairs of accounts that belong together; a domain links each of its accounts to one of them, not to all."""
    known = accounts.select(F.col("account_id").alias("b")).distinct()
    parents = accounts.select(F.col("account_id").alias("a"), F.col("parent_account_id").alias("b")).join(known, "b", "left_semi")
    owners = accounts.filter("domain <> ''").select("domain", F.col("account_id").alias("a"))
    first = owners.groupBy("domain").agg(F.min("a").alias("b"))
    return parents.select("a", "b").unionByName(owners.join(first, "domain").select("a", "b")).filter("a <> b").distinct()


def connected_companies(accounts: DataFrame) -> DataFrame:
    """Company of every account, as `account_id`, `company_id` (one of the company's accounts).

    Parent links and equal domains connect accounts over any number of steps,
    loops included. In each pass every group joins the neighbour that comes
    first in a fresh random order. This about halves the groups that still have
    links, so the passes grow with the logarithm of the longest chain.
    """
    companies = accounts.select("account_id", F.col("account_id").alias("company_id")).filter("account_id is not null").distinct()
    links = materialize(_links(accounts), "company-links")
    turn = 0
    while not links.isEmpty():
        turn += 1
        ends = links.select(F.explode(F.array(*[F.struct(F.col(x).alias("old"), F.col(y).alias("new")) for x in "ab" for y in "ab"])).alias("e"))
        joined = ends.groupBy("e.old").agg(F.min_by("e.new", F.struct(F.xxhash64(F.lit(turn), "e.new"), F.col("e.new"))).alias("new"))
        joined = materialize(joined, "company-joined")
        companies = materialize(companies.join(joined, F.col("company_id") == F.col("old"), "left").select(
            "account_id", F.coalesce("new", "company_id").alias("company_id")), "companies")
        for end in "ab":
            links = links.join(joined, F.col(end) == F.col("old")).withColumn(end, F.col("new")).drop("old", "new")
        links = materialize(links.filter("a <> b").distinct(), "company-links")
    return companies


def customer_definition_impact(boundary: DataFrame, hierarchy: DataFrame, companies: DataFrame) -> DataFrame:
    """Customers, opening ARR and retention per period under each definition of a customer.

    ARR is summed per customer before movements are classified, so what moves
    between accounts of one customer is neither churn nor expansion. Accounts
    that a definition does not know stand alone.
    """
    families = hierarchy.groupBy("account_id").agg(F.min("root_account_id").alias("family_id"))
    owned = boundary.join(families, "account_id", "left").join(companies, "account_id", "left")
    customer = F.explode(F.array(*[F.struct(F.lit(name).alias("definition"), F.coalesce(c, "account_id").alias("customer_id"))
                                   for name, c in (("account", "account_id"), ("family", "family_id"), ("company", "company_id"))]))
    totals = (owned.select("*", customer.alias("c")).groupBy("period_start", "period_end", "c.definition", "c.customer_id")
              .agg(F.sum("opening_arr_usd").alias("opening_arr_usd"), F.sum("ending_arr_usd").alias("ending_arr_usd")))
    return retention_rates(classify_arr_movement(totals), ("period_start", "period_end", "definition"),
                           opening_customers=F.count_if(F.col("opening_arr_usd") > 0), ending_customers=F.count_if(F.col("ending_arr_usd") > 0))

"""Team results along the reporting line. All people and deals are made up for the tests."""

import os

import pytest
from tables import D, account, deal, usd_rates, write_tables

from revlens.operators.teams import team_members
from revlens.plans import jobs
from revlens.plans.warehouse import Warehouse


def person(uid, manager=None, name=None):
    return {"user_id": uid, "full_name": name or uid.strip().lower(), "manager_user_id": manager, "is_active": "False"}


def test_whole_teams_with_loops_and_repeated_people(spark, scratch):
    users = [person("TOP"), person("MID", "TOP"), person("LOW", " MID "), person("LOW", "MID"),
             person("X", "Y"), person("Y", "Z"), person("Z", "X"), person("UNDER", "Z"),     # a loop of three
             person("SELF", "SELF"), person("LOST", "NOBODY"), person("ALONE", " ")]

    def owned(oid, owner, *rest, **more):
        return deal(oid, "A", *rest, **more) | {"owner_user_id": owner}

    won, lost, still = (D(2026, 1, 1), D(2026, 5, 1)), (D(2026, 1, 1), D(2026, 4, 1)), (D(2026, 1, 1), D(2026, 9, 1))
    t = write_tables(spark, scratch, crm_users=users, crm_accounts=[account("A")], fx_rates_daily=usd_rates(D(2026, 1, 1), D(2026, 6, 30)), crm_opportunities=[
        owned("1", "LOW", *won, 10, "True", "True"), owned("2", "LOW", *lost, 5, "True"), owned("3", "MID", *still, 7),
        owned("4", "TOP", *still, None), owned("5", "UNDER", *won, 3, "True", "True"), owned("6", "X", *still, 2, kind="Expansion"),
        owned("7", "NOBODY", *won, 99, "True", "True"), owned("8", None, *won, 99, "True", "True")])
    got = {r[0]: (r[1], r[2], float(r[3]), r[4], r[5], r[6], float(r[7]), r[8]) for r in jobs.sales_team_scorecard(spark, t).collect()}
    loop = (4, 3.0, 1, 1, 1.0, 2.0, 1)
    assert got == {"TOP": ("top", 3, 10.0, 1, 2, 0.5, 7.0, 2), "MID": ("mid", 2, 10.0, 1, 2, 0.5, 7.0, 1),
                   "X": ("x", *loop), "Y": ("y", *loop), "Z": ("z", *loop), "SELF": ("self", 1, 0.0, 0, 0, None, 0.0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_team_falls_below_a_team_inside_it(spark, data_root, folder):
    t = os.path.join(data_root, folder)
    if not os.path.isdir(t):
        pytest.skip(f"{t} not present")
    card = {r["manager_user_id"]: r for r in jobs.sales_team_scorecard(spark, t).collect()}
    assert card
    for manager, member in team_members(Warehouse(spark, t).users).collect():
        if member in card:
            for c in ("team_size", "new_business_won_usd", "wins", "decisions", "open_pipeline_usd", "open_deals"):
                assert card[manager][c] >= card[member][c]


def test_no_users_give_no_teams(spark, scratch):
    assert jobs.sales_team_scorecard(spark, write_tables(spark, scratch)).count() == 0

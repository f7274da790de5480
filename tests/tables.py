"""Build small landed-table folders for tests. All rows passed in are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from revlens.sources.tables import PLANNING_SCHEMAS, RAW_SCHEMAS

D = dt.date
TS = dt.datetime


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write every raw table (given rows as dicts; missing tables empty) under `folder`."""
    from pyspark.sql.types import StructType

    for name, schema in (RAW_SCHEMAS | PLANNING_SCHEMAS).items():
        st = StructType.fromDDL(schema)
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in st.fields) for r in rows]
        spark.createDataFrame(data, st).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def usd_rates(*days, currency="USD", rate="1.000000"):
    from decimal import Decimal
    return [{"rate_date": d, "currency": currency, "rate_to_usd": Decimal(rate)} for d in days]


def account(aid, name="Acme Corp", parent=None, deleted="False", domain="acme.example", region="AMER",
            segment="SMB", currency="USD"):
    return {"account_id": aid, "account_name": name, "domain": domain, "region": region, "segment": segment,
            "industry": "Retail", "owner_user_id": "U1", "created_at": TS(2024, 1, 1), "is_deleted": deleted,
            "parent_account_id": parent, "billing_currency": currency}


def term(sid, aid, start, end, arr, currency="USD", replaced_by=None, product="Core Platform", status="Active"):
    from decimal import Decimal
    return {"subscription_id": sid, "account_id": aid, "source_opportunity_id": None, "product_name": product,
            "arr": None if arr is None else Decimal(str(arr)), "currency": currency, "term_start_date": start,
            "term_end_date": end, "billing_frequency": "Annual", "status": status,
            "replaced_by_subscription_id": replaced_by}


def deal(oid, aid, created, close, amount, closed="False", won="False", stage="1-Discovery", kind="New Business",
         currency="USD"):
    from decimal import Decimal
    return {"opportunity_id": oid, "account_id": aid, "opportunity_name": oid, "owner_user_id": "U1",
            "opportunity_type": kind, "amount": None if amount is None else Decimal(str(amount)), "currency": currency,
            "created_date": created, "close_date": close, "stage_name": stage, "is_closed": closed, "is_won": won,
            "forecast_category": "Pipeline", "lead_source": "Inbound"}


def move(hid, oid, to_stage, at, from_stage=None):
    return {"history_id": hid, "opportunity_id": oid, "from_stage": from_stage, "to_stage": to_stage,
            "changed_at": at, "changed_by_user_id": "U1"}


def event(eid, aid, ts, seq, session="s1", email="a@x.example", name="api.call", source="f1"):
    return {"event_id": eid, "account_id": aid, "user_email": email, "event_name": name, "event_ts": ts,
            "session_id": session, "source_file": source, "ingest_seq": seq}

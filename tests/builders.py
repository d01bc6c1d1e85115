"""Small CRM tables built row by row for hand-checked cases; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from funnelspark.sources import schemas


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def contacts(spark, rows):
    base = {"created_date": dt.date(2024, 1, 1), "lead_status": "New_Lead", "first_name": "a", "last_name": "b",
            "department": "d", "job_level": "j", "is_primary_contact": True,
            "updated_at": dt.datetime(2024, 1, 1)}
    return _frame(spark, schemas.CONTACTS, [{**base, **r} for r in rows])


def opportunities(spark, rows):
    base = {"stage": "Closed_Won", "closed_won": True, "created_date": dt.date(2024, 1, 1),
            "close_date": dt.date(2024, 3, 1), "product_line": "Core", "win_probability": 0.5,
            "opportunity_name": "o", "account_id": 1}
    return _frame(spark, schemas.OPPORTUNITIES, [{**base, **r} for r in rows])


def touchpoints(spark, rows):
    base = {"touchpoint_type": "page_visit", "ingested_at": dt.datetime(2024, 6, 1)}
    return _frame(spark, schemas.TOUCHPOINTS, [{**base, **r} for r in rows])


def accounts(spark, rows):
    base = {"company_name": "c", "company_size": "SMB", "region": "NA", "country": "US", "account_owner": "o",
            "crm_id": "x", "account_created_date": dt.date(2023, 1, 1)}
    return _frame(spark, schemas.ACCOUNTS, [{**base, **r} for r in rows])


def ts(month: int, day: int, hour: int = 10, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


def journey(spark, touches, amount, conv_date, contact_id=1, opportunity_id=100):
    """One won deal of `amount` converting on `conv_date`, with touches given as (channel, timestamp)."""
    c = contacts(spark, [{"contact_id": contact_id, "opportunity_date": conv_date, "closed_date": conv_date,
                          "mql_date": dt.date(2024, 1, 1), "lead_status": "Closed_Won"}])
    o = opportunities(spark, [{"opportunity_id": opportunity_id, "primary_contact_id": contact_id,
                               "amount": amount}])
    t = touchpoints(spark, [{"touchpoint_id": 1000 + i, "contact_id": contact_id, "channel": ch,
                             "touchpoint_timestamp": when} for i, (ch, when) in enumerate(touches)])
    return c, o, t

"""Declared schemas of the six CRM tables and the columns each analysis requires."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                         T.DateType(), T.BooleanType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CAMPAIGNS = _schema(
    ("campaign_id", L), ("campaign_name", S), ("campaign_type", S), ("channel", S),
    ("start_date", DT), ("end_date", DT), ("budget", D), ("target_segment", S), ("status", S),
)

ACCOUNTS = _schema(
    ("account_id", L), ("company_name", S), ("industry", S), ("company_size", S),
    ("employee_count", I), ("region", S), ("country", S), ("account_created_date", DT),
    ("account_owner", S), ("icp_score", I), ("crm_id", S),
)

CONTACTS = _schema(
    ("contact_id", L), ("account_id", L), ("email", S), ("first_name", S), ("last_name", S),
    ("job_title", S), ("job_level", S), ("department", S), ("created_date", DT), ("lead_source", S),
    ("lead_status", S), ("mql_date", DT), ("sql_date", DT), ("sal_date", DT),
    ("opportunity_date", DT), ("closed_date", DT), ("is_primary_contact", B), ("updated_at", TS),
)

OPPORTUNITIES = _schema(
    ("opportunity_id", L), ("account_id", L), ("primary_contact_id", L), ("opportunity_name", S),
    ("stage", S), ("amount", D), ("created_date", DT), ("close_date", DT), ("product_line", S),
    ("win_probability", D), ("loss_reason", S), ("closed_won", B),
)

TOUCHPOINTS = _schema(
    ("touchpoint_id", L), ("contact_id", L), ("account_id", L), ("touchpoint_type", S),
    ("channel", S), ("campaign_id", L), ("touchpoint_timestamp", TS), ("content_asset", S),
    ("utm_source", S), ("utm_medium", S), ("utm_campaign", S), ("cost", D), ("landing_page", S),
    ("ingested_at", TS),
)

DEAL_UPDATES = _schema(
    ("update_id", L), ("opportunity_id", L), ("stage", S), ("amount", D), ("win_probability", D),
    ("close_date", DT), ("is_deleted", B), ("updated_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "campaigns": CAMPAIGNS,
    "accounts": ACCOUNTS,
    "contacts": CONTACTS,
    "opportunities": OPPORTUNITIES,
    "touchpoints": TOUCHPOINTS,
    "deal_updates": DEAL_UPDATES,
}

# Columns without which no analysis of the table can run: keys and the fields that define the funnel.
REQUIRED: dict[str, tuple[str, ...]] = {
    "campaigns": ("campaign_id", "campaign_name", "channel"),
    "accounts": ("account_id", "industry", "company_size"),
    "contacts": ("contact_id", "account_id", "created_date", "lead_status", "mql_date", "sql_date",
                 "sal_date", "opportunity_date", "closed_date"),
    "opportunities": ("opportunity_id", "primary_contact_id", "stage", "amount", "created_date",
                      "close_date", "closed_won"),
    "touchpoints": ("touchpoint_id", "contact_id", "channel", "touchpoint_timestamp"),
    "deal_updates": ("update_id", "opportunity_id", "updated_at", "is_deleted"),
}

# Natural key of each table.
KEYS: dict[str, str] = {
    "campaigns": "campaign_id",
    "accounts": "account_id",
    "contacts": "contact_id",
    "opportunities": "opportunity_id",
    "touchpoints": "touchpoint_id",
    "deal_updates": "update_id",
}

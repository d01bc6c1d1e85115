"""Vocabularies and defaults shared by every analysis.

The word lists below are the canonical spellings used by the CRM tables; dirty values in the raw
tables are matched to them case-insensitively (see :mod:`funnelspark.functions.text`).
"""

from __future__ import annotations

import datetime as _dt

# The ten marketing and sales channels a touch can come from, in display order.
CHANNELS = (
    "Paid_Search",
    "Paid_Social",
    "Organic_Search",
    "Email",
    "Content_Syndication",
    "Direct",
    "Webinar",
    "Events",
    "Partner",
    "Outbound_Sales",
)

# The nine lead sources a contact can be created from (not the same list as the channels).
LEAD_SOURCES = (
    "Organic_Search",
    "Paid_Search",
    "Paid_Social",
    "Email",
    "Content_Syndication",
    "Event",
    "Partner_Referral",
    "Direct",
    "Webinar",
)

# Lead statuses in funnel order; the first six are the "active" stages.
STATUSES = (
    "New_Lead",
    "MQL",
    "SQL",
    "SAL",
    "Opportunity",
    "Negotiation",
    "Closed_Won",
    "Closed_Lost",
    "Disqualified",
    "Recycled",
)
ACTIVE_STAGES = STATUSES[:6]

# Funnel milestones: stage name and the contact column holding the day it was reached.
MILESTONES = (
    ("New_Lead", "created_date"),
    ("MQL", "mql_date"),
    ("SQL", "sql_date"),
    ("SAL", "sal_date"),
    ("Opportunity", "opportunity_date"),
)

# Deal stages; the first three are open.
DEAL_STAGES = ("Discovery", "Proposal", "Negotiation", "Closed_Won", "Closed_Lost")

# Days a median stay may last before the stage counts as a bottleneck.
BOTTLENECK_THRESHOLDS = {"MQL": 25, "SQL": 14, "SAL": 20, "Opportunity": 60}

# The four channels whose presence the conversion regression uses as features.
REGRESSION_CHANNELS = ("Paid_Search", "Events", "Webinar", "Email")

# Attribution model labels, in display order.
MODELS = ("first_touch", "last_touch", "linear", "time_decay", "position_based", "data_driven")

# Employee-count upper bounds (exclusive) of the revenue tiers.
REVENUE_TIERS = ((50, "Under_1M"), (500, "1M_10M"), (5000, "10M_100M"), (None, "100M_Plus"))

# ICP score lower bounds of the account-fit tiers.
ICP_TIERS = ((70, "High"), (40, "Medium"), (None, "Low"))

HALF_LIFE_DAYS = 7.0
# Position-based credit of the first touch, the last one and all between.
POSITION_WEIGHTS = (0.4, 0.4, 0.2)
MIN_POSITIVE_CONVERSIONS = 10
DEFAULT_AS_OF = _dt.date(2026, 1, 15)

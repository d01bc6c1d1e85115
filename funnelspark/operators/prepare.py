"""Preparation: conformed views of the raw CRM tables that the analyses share.

Touches arrive re-delivered, with dirty channel text, and the journey behind a deal can be very long.
The building blocks here therefore

* collapse copies of a touch with an aggregation (partial, map-side, so a hot copy group shrinks
  before the shuffle),
* summarise journeys as *cells* — one row per (deal, dimension value, touch day) — before any
  per-deal window runs, so a journey of any length becomes at most (dimension values × days) rows,
* find first and last touches with `min`/`max` of one exact (timestamp, id) number (`touch_key`), an aggregate that is
  combined map-side rather than a window over the whole journey.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions import text

TS, TID = "touchpoint_timestamp", "touchpoint_id"


# --------------------------------------------------------------------------------------------- touches

def distinct_touches(touchpoints: DataFrame) -> DataFrame:
    """One row per touchpoint_id, channel normalised.

    Copies of a touch should differ only in `ingested_at`, which keeps the earliest arrival. When a copy
    lacks a field another copy carries, the carried value wins: every column takes the smallest non-null
    value over the copies, which is deterministic and combined map-side.
    """
    others = [c for c in touchpoints.columns if c not in (TID, "ingested_at", "channel")]
    # The channel is carried as its small integer code, so the aggregate over the columns the
    # attribution path reads (ids, timestamp, cost, channel) keeps fixed-width buffers and runs hash-based.
    aggs = [F.min(c).alias(c) for c in others] + [F.min(text.channel_code("channel")).alias("channel")]
    if "ingested_at" in touchpoints.columns:
        aggs.append(F.min("ingested_at").alias("ingested_at"))
    deduped = touchpoints.groupBy(TID).agg(*aggs)
    return deduped.withColumn("channel", text.channel_name("channel")).select(touchpoints.columns)


def touches_of(people: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """`distinct_touches` of the contacts in `people` only.

    Copies of a touch share their contact, so all others are dropped before anything is shuffled by touch.
    """
    return distinct_touches(touchpoints.join(people.select("contact_id"), "contact_id", "left_semi")
                            .select(touchpoints.columns))


# A touch's journey order (timestamp, then id) as one exact DECIMAL(38,0): microseconds since the epoch
# × 2^64 + (id + 2^63). The id term lies in [0, 2^64), so comparing keys compares (timestamp, id)
# lexicographically, and the microseconds come from timestamp arithmetic, independent of time zones.
# A single fixed-width number keeps min/max over it in hash aggregation; a (timestamp, id) struct would
# force a sort-based aggregate over every touch.
_TOUCH_KEY = ("CAST(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', touchpoint_timestamp)"
              " AS DECIMAL(38,0)) * 18446744073709551616BD"
              " + (CAST(touchpoint_id AS DECIMAL(38,0)) + 9223372036854775808BD)")


def touch_key() -> Column:
    """Journey order of a touch (timestamp, then id) as one comparable DECIMAL(38,0)."""
    return F.expr(_TOUCH_KEY).cast("decimal(38,0)")


def touch_key_id(key: Column) -> Column:
    """The touchpoint_id inside a `touch_key` value (exact: a remainder, no division)."""
    return (F.pmod(key, F.expr("18446744073709551616BD")) - F.expr("9223372036854775808BD")).cast("long")


def first_touch_channel(touchpoints: DataFrame) -> DataFrame:
    """Every contact's earliest touch (by timestamp, then lowest id) and its normalised channel.

    Copies of a touch do not change a minimum, so no de-duplication pass is needed. The first touch is
    the minimum `touch_key`, its channel the channel code at that key (`min_by`), and its time the
    earliest timestamp; all three are fixed-width, so the per-contact aggregate is hash-based.
    """
    key = touch_key()
    first = (touchpoints.groupBy("contact_id")
             .agg(F.min(key).alias("_k"), F.min_by(text.channel_code("channel"), key).alias("_c"),
                  F.min(TS).alias("first_touch_at")))
    return first.select("contact_id", touch_key_id(F.col("_k")).alias(TID),
                        text.channel_name(F.col("_c")).alias("channel"), "first_touch_at")


# ----------------------------------------------------------------------------------------------- deals

def won_deals(contacts: DataFrame, opportunities: DataFrame, anchor: str = "opportunity_date") -> DataFrame:
    """Won deals whose primary contact has a conversion day.

    Columns: opportunity_id, contact_id, amount (NULL as 0), close_date (the deal's), conv_date (the contact's
    `anchor` date), closed_date (the contact's). A contact with two won deals gives two rows; credit is split per deal.
    """
    deals = (opportunities.filter(F.col("closed_won"))
             .select("opportunity_id", F.col("primary_contact_id").alias("contact_id"),
                     F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"), "close_date"))
    anchors = (contacts.filter(F.col(anchor).isNotNull())
               .select("contact_id", F.col(anchor).alias("conv_date"), "closed_date"))
    return deals.join(anchors, "contact_id")


def position_weight(weights: Sequence[float], n: Column, touches: Column, has_first: Column,
                    has_last: Column) -> Column:
    """Position-based weight of `touches` of a journey's `n`, of which one may be its first and one its last.

    `weights` are those of the first touch, the last one and all between. Two touches split by the first two weights
    (evenly if both are 0), a single touch gets everything.
    """
    first, last, middle = weights
    share = first / (first + last) if first + last else 0.5
    return (F.when(n == 1, F.lit(1.0))
            .when(n == 2, F.lit(share) * has_first + F.lit(1 - share) * has_last)
            .otherwise(F.lit(float(first)) * has_first + F.lit(float(last)) * has_last
                       + F.lit(float(middle)) / (n - 2) * (touches - has_first - has_last)))


def day_cells(touches: DataFrame, dims: Sequence[str] = ("channel",)) -> DataFrame:
    """Touches counted per (contact, dims, day), with their cost and the journey order of the first and last."""
    return (touches.groupBy("contact_id", *dims, F.to_date(TS).alias("day"))
            .agg(F.count(F.lit(1)).alias("touches"),
                 F.min(touch_key()).alias("first_key"),
                 F.max(touch_key()).alias("last_key"),
                 F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).alias("cost")))


def journey_cells(deals: DataFrame, touches: DataFrame, dims: Sequence[str] = ("channel",),
                  half_life: float = settings.HALF_LIFE_DAYS, post_conversion: str = "clamp",
                  touch_filter: Column | None = None,
                  position_weights: Sequence[float] = settings.POSITION_WEIGHTS) -> DataFrame:
    """Per-deal touch credit weights, one row per (deal, dims, touch day).

    `touches` must hold one row per touch (see `distinct_touches`). Every touch of one cell shares its
    day, hence its decay age, so each model's weight of a cell is the sum of its touches' weights.
    Columns: opportunity_id, contact_id, amount, conv_date, dims, day, age, touches, cost, n,
    has_first, has_last and the weights w_first, w_last, w_linear, w_position, w_decay and w_signed
    (time decay with touches after conversion weighing more).

    `post_conversion` sets how touches after the conversion day weigh under time decay: 'clamp' counts
    them as age 0, 'exclude' drops them before anything is weighed, 'signed' lets them weigh more.
    `touch_filter` keeps only matching touches, before weighing. `position_weights`: see `position_weight`.
    """
    dims = list(dims)
    t = touches if touch_filter is None else touches.filter(touch_filter)
    cells = day_cells(t, dims)
    j = deals.join(cells, "contact_id").withColumn("age", F.datediff("conv_date", "day"))
    if post_conversion == "exclude":
        j = j.filter(F.col("age") >= 0)
    elif post_conversion not in ("clamp", "signed"):
        raise ValueError(f"post_conversion must be clamp, exclude or signed, not {post_conversion!r}")

    # Partitioning by contact as well as deal lets the window reuse the join's shuffle.
    deal = Window.partitionBy("contact_id", "opportunity_id")
    decay_age = F.greatest(F.col("age"), F.lit(0)) if post_conversion == "clamp" else F.col("age")
    j = (j.withColumn("_dage", decay_age)
         .withColumn("n", F.sum("touches").over(deal))
         .withColumn("has_first", F.col("first_key") == F.min("first_key").over(deal))
         .withColumn("has_last", F.col("last_key") == F.max("last_key").over(deal))
         # Ages are shifted by the deal's youngest touch before exponentiating, so the largest raw weight
         # is 1 and no journey overflows or underflows; normalised weights are unchanged.
         .withColumn("_raw", F.col("touches") * F.pow(F.lit(2.0),
                     -(F.col("_dage") - F.min("_dage").over(deal)) / F.lit(float(half_life))))
         .withColumn("_raw_sum", F.sum("_raw").over(deal))
         .withColumn("_sraw", F.col("touches") * F.pow(F.lit(2.0),
                     -(F.col("age") - F.min("age").over(deal)) / F.lit(float(half_life))))
         .withColumn("_sraw_sum", F.sum("_sraw").over(deal)))
    nf = F.col("has_first").cast("double")
    nl = F.col("has_last").cast("double")
    n = F.col("n").cast("double")
    position = position_weight(position_weights, n, F.col("touches"), nf, nl)
    return (j.withColumn("w_first", nf)
            .withColumn("w_last", nl)
            .withColumn("w_linear", F.col("touches") / n)
            .withColumn("w_position", position)
            .withColumn("w_decay", F.col("_raw") / F.col("_raw_sum"))
            .withColumn("w_signed", F.col("_sraw") / F.col("_sraw_sum"))
            .drop("_dage", "_raw", "_raw_sum", "_sraw", "_sraw_sum"))


def won_journeys(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """The ordered touches behind every won deal: position rn, journey length n, age at conversion."""
    deals = won_deals(contacts, opportunities)
    t = (touches_of(deals, touchpoints).select(TID, "contact_id", "channel", "campaign_id", TS)
         .withColumn("day", F.to_date(TS)))
    # A touch's position is the number of touches on the contact's earlier days plus its position within its
    # own day, so no task orders a whole journey, only its days and the touches of one day.
    journey = Window.partitionBy("contact_id")
    days = (t.groupBy("contact_id", "day").agg(F.count(F.lit(1)).alias("touches"))
            .withColumn("before", F.sum("touches").over(journey.orderBy("day")) - F.col("touches"))
            .withColumn("n", F.sum("touches").over(journey).cast("int")))
    within_day = F.row_number().over(Window.partitionBy("contact_id", "day").orderBy(TS, TID))
    numbered = t.withColumn("within_day", within_day).join(days, ["contact_id", "day"])
    return (deals.join(numbered, "contact_id")
            .select("opportunity_id", "contact_id", "amount", "conv_date", TID, "channel", "campaign_id", TS,
                    (F.col("before") + F.col("within_day")).cast("int").alias("rn"), "n",
                    F.datediff("conv_date", "day").alias("age_days")))


# -------------------------------------------------------------------------------------------- contacts

def contact_facts(contacts: DataFrame) -> DataFrame:
    """One row per contact with funnel flags: has_mql, has_sql, has_sal, has_opp and won (by status)."""
    return contacts.select(
        "*",
        F.col("mql_date").isNotNull().alias("has_mql"),
        F.col("sql_date").isNotNull().alias("has_sql"),
        F.col("sal_date").isNotNull().alias("has_sal"),
        F.col("opportunity_date").isNotNull().alias("has_opp"),
        text.is_won_status("lead_status").alias("won"),
    )


def won_revenue_by_contact(opportunities: DataFrame) -> DataFrame:
    """Per primary contact of won deals: won_amount (NULL amounts skipped), won_deals and won_amount_n,
    the number of non-null amounts (for means)."""
    return (opportunities.filter(F.col("closed_won"))
            .groupBy(F.col("primary_contact_id").alias("contact_id"))
            .agg(F.sum("amount").alias("won_amount"),
                 F.count(F.lit(1)).alias("won_deals"),
                 F.count("amount").alias("won_amount_n")))


def derive_lead_status(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Status implied by each lead's milestones and deal outcome, against the stored status."""
    winners = (opportunities.filter(F.col("closed_won"))
               .select(F.col("primary_contact_id").alias("contact_id")).distinct()
               .withColumn("_has_win", F.lit(True)))
    c = contacts.join(winners, "contact_id", "left")
    derived = (F.when(F.col("opportunity_date").isNotNull() & F.col("closed_date").isNotNull(),
                      F.when(F.coalesce(F.col("_has_win"), F.lit(False)), F.lit("Closed_Won"))
                      .otherwise(F.lit("Closed_Lost")))
               .when(F.col("opportunity_date").isNotNull(), F.lit("Opportunity"))
               .when(F.col("sal_date").isNotNull(), F.lit("SAL"))
               .when(F.col("sql_date").isNotNull(), F.lit("SQL"))
               .when(F.col("mql_date").isNotNull(), F.lit("MQL"))
               .otherwise(F.lit("New_Lead")))
    stored = F.trim(F.col("lead_status"))
    d, s = F.lower(F.col("derived_status")), F.lower(F.col("stored_status"))
    agrees = F.coalesce((d == s)
                        | ((s == "disqualified") & (d == "sql"))
                        | ((s == "recycled") & (d == "mql")), F.lit(False))
    return (c.select("contact_id", derived.alias("derived_status"), stored.alias("stored_status"))
            .withColumn("agrees", agrees))


def stays_of_lead() -> Column:
    """A lead's stays, one per milestone in funnel order; `entered_date` is null for those it never reached.

    Entry dates are raised to the previous stay's entry when earlier (a running maximum, which
    `greatest` gives directly since it skips NULLs). A stay followed by a later reached stage exits on
    that stage's entry as 'Converted'; a Recycled MQL or Disqualified SQL stay exits on `closed_date`,
    else 30 days after entry; every other stay is open.
    """
    names = [name for name, _ in settings.MILESTONES]
    cols = [col for _, col in settings.MILESTONES]
    entered = []
    for i, col in enumerate(cols):
        running = F.greatest(*[F.col(c) for c in cols[: i + 1]]) if i else F.col(col)
        entered.append(F.when(F.col(col).isNotNull(), running))
    status = text.status_key("lead_status")
    stays = []
    for i, name in enumerate(names):
        nxt = F.coalesce(*entered[i + 1:]) if i + 1 < len(names) else F.lit(None).cast("date")
        terminal = None
        if name == "MQL":
            terminal = F.when(status == "recycled", F.lit("Recycled"))
        elif name == "SQL":
            terminal = F.when(status == "disqualified", F.lit("Disqualified"))
        if terminal is None:
            terminal = F.lit(None).cast("string")
        closes = F.coalesce(F.col("closed_date"), F.date_add(entered[i], 30))
        exited = F.when(nxt.isNotNull(), nxt).when(terminal.isNotNull(), closes)
        reason = F.when(nxt.isNotNull(), F.lit("Converted")).otherwise(terminal)
        stays.append(F.struct(F.lit(name).alias("stage_name"), entered[i].alias("entered_date"),
                              exited.alias("exited_date"), reason.alias("exit_reason")))
    return F.array(*stays)


def stage_history(contacts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One stay per milestone a lead reached, built row-locally (no shuffle), with the contact's columns `keep`."""
    exploded = contacts.select("contact_id", "account_id", *keep, F.inline(stays_of_lead()))
    return (exploded.filter(F.col("entered_date").isNotNull())
            .select("contact_id", "account_id", "stage_name", "entered_date", "exited_date",
                    F.datediff("exited_date", "entered_date").alias("days_in_stage"), "exit_reason", *keep))


def ended_stays(contacts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """`stage_history` with `end_date`: the exit or, for an Opportunity stay, the day the lead was closed.

    Null while the stay goes on. Where dates are out of order it can lie before the entry.
    """
    stays = stage_history(contacts, list(dict.fromkeys(["closed_date", *keep])))
    return stays.withColumn("end_date", F.when(F.col("stage_name") == "Opportunity", F.col("closed_date"))
                            .otherwise(F.col("exited_date")))


def flag_touches(contacts: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Flag each contact's first touch and its last touches strictly before the MQL and opportunity days.

    Touches are first reduced to (contact, day) extremes, so the per-contact step reads at most one row
    per active day; the marked ids are then joined back on the unique touch id.
    """
    t = distinct_touches(touchpoints).select(TID, "contact_id", TS)
    days = (t.groupBy("contact_id", F.to_date(TS).alias("day"))
            .agg(F.min(touch_key()).alias("lo"), F.max(touch_key()).alias("hi")))
    milestones = contacts.select("contact_id", "mql_date", "opportunity_date")
    marks = (days.join(milestones, "contact_id")
             .groupBy("contact_id")
             .agg(F.min("lo").alias("first"),
                  F.max(F.when(F.col("day") < F.col("mql_date"), F.col("hi"))).alias("mql_last"),
                  F.max(F.when(F.col("day") < F.col("opportunity_date"), F.col("hi"))).alias("opp_last")))
    ids = marks.select(F.inline(F.array(
        F.struct(touch_key_id(F.col("first")).alias(TID), F.lit("first").alias("flag")),
        F.struct(touch_key_id(F.col("mql_last")).alias(TID), F.lit("mql").alias("flag")),
        F.struct(touch_key_id(F.col("opp_last")).alias(TID), F.lit("opp").alias("flag")))))
    flags = (ids.filter(F.col(TID).isNotNull()).groupBy(TID)
             .agg(F.max((F.col("flag") == "first").cast("int")).alias("_f"),
                  F.max((F.col("flag") == "mql").cast("int")).alias("_m"),
                  F.max((F.col("flag") == "opp").cast("int")).alias("_o")))
    kept = t.join(milestones.select("contact_id"), "contact_id", "left_semi")
    return (kept.join(flags, TID, "left")
            .select(TID, "contact_id",
                    (F.coalesce(F.col("_f"), F.lit(0)) == 1).alias("is_first_touch"),
                    (F.coalesce(F.col("_m"), F.lit(0)) == 1).alias("is_last_touch_before_mql"),
                    (F.coalesce(F.col("_o"), F.lit(0)) == 1).alias("is_last_touch_before_opp")))


# ------------------------------------------------------------------------------------ deals / accounts

def derive_opportunities(opportunities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Conformed deals: trimmed stage, open/closed and won flags, days to close and a consistency flag."""
    stage = F.trim(F.col("stage"))
    key = F.lower(stage)
    leads = contacts.select(F.col("contact_id").alias("primary_contact_id"),
                            F.col("opportunity_date").alias("_lead_opp_date"),
                            F.lit(True).alias("_lead_found"))
    o = opportunities.join(leads, "primary_contact_id", "left")
    is_won = F.coalesce(key == "closed_won", F.lit(False))
    is_closed = F.coalesce(key.isin("closed_won", "closed_lost"), F.lit(False))
    mismatch = (F.coalesce(F.col("closed_won") != is_won, F.lit(True))
                | F.col("_lead_found").isNull() | F.col("_lead_opp_date").isNull())
    return o.select("opportunity_id", "primary_contact_id", stage.alias("stage"),
                    is_closed.alias("is_closed"), is_won.alias("is_won"),
                    F.datediff("close_date", "created_date").alias("days_to_close"),
                    mismatch.alias("flag_mismatch"))


def account_revenue_tier(accounts: DataFrame) -> DataFrame:
    """Each account's revenue tier from its employee count (upper bounds exclusive)."""
    emp = F.col("employee_count")
    tier = None
    for bound, label in settings.REVENUE_TIERS:
        if bound is None:
            tier = tier.when(emp.isNotNull(), F.lit(label))
        else:
            tier = F.when(emp < bound, F.lit(label)) if tier is None else tier.when(emp < bound, F.lit(label))
    return accounts.select("account_id", "employee_count", tier.alias("revenue_tier"))


def enrich_touches(touchpoints: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign name and channel for each touch, with UTM source, medium and campaign tags.

    The campaign table is a small dimension; the planner broadcasts it when its measured size is
    under the broadcast threshold and keeps a shuffle join otherwise.
    """
    t = distinct_touches(touchpoints).select(TID, "campaign_id", "channel", "touchpoint_type")
    camp = campaigns.select("campaign_id", F.col("campaign_name").alias("_cname"),
                            F.col("channel").alias("_cchannel"), F.lit(True).alias("_matched"))
    j = t.join(camp, "campaign_id", "left")
    chan = F.when(F.col("_matched"), F.col("_cchannel")).otherwise(F.col("channel"))
    return j.select(
        TID,
        F.col("_cname").alias("campaign_name"),
        chan.alias("channel"),
        F.translate(F.lower(chan), "_", "-").alias("utm_source"),
        F.translate(F.lower(F.trim(F.col("touchpoint_type"))), "_", "-").alias("utm_medium"),
        F.col("campaign_id").cast("string").alias("utm_campaign"),
    )

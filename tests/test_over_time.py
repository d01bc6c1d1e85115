"""Survival, misspelt people, reach, deal history, sessions and running credit against plain Python versions."""

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import builders
from funnelspark import jobs
from funnelspark.functions import text
from funnelspark.operators import people, prepare, reach, sessions, survival
from funnelspark.sources.deals import apply_deal_updates, current_deals
from funnelspark.sources.tables import load_tables


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def distinct_touches(t):
    """One row per touch; where the first copy lacks a value, that of the next one counts."""
    touches = t.touchpoints.withColumn("channel", text.channel("channel")).toPandas()
    return touches.sort_values("ingested_at").groupby("touchpoint_id", as_index=False).first()


def test_stage_survival(spark, base):
    as_of = dt.date(2025, 6, 30)
    contacts = load_tables(spark, base).contacts
    closed = {r[0]: r[1] for r in contacts.select("contact_id", "closed_date").collect()}
    stays = defaultdict(list)
    for r in prepare.stage_history(contacts.dropDuplicates(["contact_id"])).collect():
        end = closed[r["contact_id"]] if r["stage_name"] == "Opportunity" else r["exited_date"]
        end = max(end, r["entered_date"]) if end else None
        if r["entered_date"] <= as_of:
            over = end is not None and end <= as_of
            stays[r["stage_name"]].append((((end if over else as_of) - r["entered_date"]).days, over))
    expected = {}
    for stage, own in stays.items():
        left, median, at_90 = 1.0, None, 1.0
        for d in sorted({length for length, over in own if over}):
            left *= 1 - sum(x == (d, True) for x in own) / sum(length >= d for length, _ in own)
            median = d if median is None and left <= 0.5 + 1e-9 else median
            at_90 = left if d <= 90 else at_90
        expected[stage] = (len(own), sum(not over for _, over in own), median, pytest.approx(1 - at_90))
    got = survival.stage_survival(contacts.dropDuplicates(["contact_id"]), as_of).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected
    assert survival.stage_survival(contacts.limit(0)).count() == 0


def near(a, b):
    """Whether two texts are equal or one edit apart."""
    if a == b:
        return True
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        return len(diff) == 1 or (len(diff) == 2 and diff[1] == diff[0] + 1 and a[diff[0]] == b[diff[1]]
                                  and a[diff[1]] == b[diff[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(rows):
    """`rows` are (contact_id, created, email, account, first, last)."""
    top = {r[0]: r[0] for r in rows}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    def plain(value):
        return (value or "").strip().lower()

    own = [(i, plain(email), account, plain(f"{plain(first)} {plain(last)}"))
           for i, _, email, account, first, last in rows]
    for k, (i, email, account, name) in enumerate(own):
        for j, other, its_account, its_name in own[:k]:
            if (email and other and near(email, other)) or (
                    account is not None and account == its_account and name and its_name and near(name, its_name)):
                low, high = sorted((root(i), root(j)))
                top[high] = low
    created = {r[0]: r[1] for r in rows}
    persons = defaultdict(list)
    for i in top:
        persons[root(i)].append(i)
    return {(i, min(p, key=lambda c: (created[c], c)), len(p)) for p in persons.values() if len(p) > 1 for i in p}


def test_misspelt_people(spark):
    # Names and addresses are invented, and misspelt on purpose.
    rng = random.Random(3)
    letters = "abé𝒳 "

    def spoilt(word):
        i = rng.randrange(len(word) + 1)
        kind = rng.randrange(4)
        return [word[:i] + rng.choice(letters) + word[i:], word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i + 1:],
                word[:i] + word[i + 1:i + 2] + word[i:i + 1] + word[i + 2:]][kind]

    rows = []
    for i in range(300):
        email = "".join(rng.choice("abcdefgh") for _ in range(6)) + "@x.example"
        row = [i, dt.date(2024, 1, 1 + rng.randrange(28)), email, rng.choice([None, 1, 2]), f"N{i * 7919 % 1000}", f"L{i * 31}"]
        if rows and rng.random() < 0.5:
            field, other = rng.choice([2, 4, 5]), rng.choice(rows)
            row[3], row[4], row[5] = other[3], other[4], other[5]
            row[field] = spoilt(other[field] or "x")
        rows.append(row)
    rows += [[1000, dt.date(2024, 1, 1), " ", 5, None, "x"], [1001, dt.date(2024, 1, 1), None, 5, " ", " "],
             [1002, dt.date(2024, 1, 1), "　AbaB@y.example\n", None, "p", "q"],
             [1003, dt.date(2023, 1, 1), "abba@Y.example", None, "r", "s"], [1004, dt.date(2023, 1, 1), "b", 7, "t", "u"],
             [1005, dt.date(2023, 1, 1), "a", 8, "v", "w"]]
    contacts = spark.createDataFrame([tuple(r) for r in rows], "contact_id long, created_date date, email string, "
                                     "account_id long, first_name string, last_name string").repartition(3)
    assert {tuple(r) for r in people.similar_leads(contacts).collect()} == grouped(
        [r if r[4] is not None else [*r[:4], "", ""] for r in rows])
    assert people.similar_leads(contacts.limit(0)).count() == 0


def test_short_texts_link_when_one_edit_apart(spark):
    texts = ["".join(t) for n in (1, 2, 3, 4) for t in itertools.product("ab𝒳", repeat=n)]
    values = spark.createDataFrame(list(enumerate(texts)), "contact_id long, value string").withColumn(
        "scope", F.lit(None).cast("long"))

    def near(a, b):
        a, b = sorted((a, b), key=len)
        changed = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(changed) == 2 and changed[1] == changed[0] + 1 and a[changed[0]:][:2] == b[changed[0]:][1::-1]
        return len(changed) == 1 or swapped if len(a) == len(b) else a in [b[:i] + b[i + 1:] for i in range(len(b))]

    assert all(near(texts[a], texts[b]) for a, b in people.similar_links(values).collect())
    # A text of n characters is sent out as n + 1 rows.
    sent = values.select(F.size(people.shortened(F.col("scope"), F.col("value"))), F.length("value") + 1)
    assert all(rows == expected for rows, expected in sent.collect())


def test_similar_leads_hold_all_duplicates(spark, base):
    similar = jobs.similar_leads(spark, base).toPandas().set_index("contact_id").surviving_id
    exact = jobs.lead_duplicates(spark, base).toPandas()
    assert len(exact) and exact.groupby("email").contact_id.agg(lambda ids: similar[ids].nunique()).eq(1).all()


def test_reach(spark, base, tmp_path):
    t = load_tables(spark, base)
    types = t.campaigns.toPandas().set_index("campaign_id").campaign_type
    touches = distinct_touches(t)
    touches["month"] = touches.touchpoint_timestamp.dt.strftime("%Y-%m")
    touches["type"] = touches.campaign_id.map(types).fillna("None")
    people_of, count = defaultdict(set), Counter()
    for r in touches.itertuples():
        for mask in range(8):
            key = tuple(v if mask >> i & 1 else None for i, v in enumerate((r.month, r.channel, r.type)))
            people_of[key].add(r.contact_id)
            count[key] += 1
    got = {tuple(r)[:3]: (r["touches"], r["leads"]) for r in jobs.reach_sketches(spark, base).collect()}
    assert {k: n for k, (n, _) in got.items()} == dict(count)
    assert all(abs(leads - len(people_of[k])) <= 0.03 * len(people_of[k]) for k, (_, leads) in got.items())

    # Touches that arrive later change only the summaries of their month.
    table = str(tmp_path / "reach")
    months = sorted(touches.month.unique())
    early = t.touchpoints.where(F.date_format("touchpoint_timestamp", "yyyy-MM") != months[-1])
    reach.store_reach(early, t.campaigns, table)
    reach.store_reach(t.touchpoints, t.campaigns, table, [months[-1]])
    summaries = reach.read_reach(spark, table)
    assert {tuple(r)[:3]: (r["touches"], r["leads"]) for r in reach.reach_cube(summaries).collect()} == got
    some = reach.reach(summaries.where(F.col("month").isin(months[-3:]) & F.col("channel").isin("Email", "Direct"))).first()
    exact = touches[touches.month.isin(months[-3:]) & touches.channel.isin(["Email", "Direct"])].contact_id.nunique()
    assert abs(some["leads"] - exact) <= 0.03 * exact


def test_deal_history(spark, base):
    t = load_tables(spark, base)
    deals = t.opportunities.dropDuplicates(["opportunity_id"]).toPandas()
    edits = t.deal_updates.toPandas().drop_duplicates("update_id").sort_values(["updated_at", "update_id"])
    edits = {i: g for i, g in edits.groupby("opportunity_id")}
    touches = {c: list(g.touchpoint_timestamp) for c, g in distinct_touches(t).groupby("contact_id")}
    expected = {}

    def plain(values):
        return tuple(None if pd.isna(v) else v for v in values)

    for d in deals.itertuples():
        start = pd.Timestamp(d.created_date)
        state = plain((d.stage, d.amount, d.win_probability, d.close_date, False))
        at = {start: state}
        for e in edits[d.opportunity_id].itertuples() if d.opportunity_id in edits else []:
            new = plain((e.stage, e.amount, e.win_probability, e.close_date, e.is_deleted))
            state = tuple(old if value is None else value for old, value in zip(state, new))
            at[max(start, e.updated_at)] = state
        changes = [(when, s) for k, (when, s) in enumerate(at.items()) if not k or s != list(at.values())[k - 1]]
        for k, (when, s) in enumerate(changes):
            end = changes[k + 1][0] if k + 1 < len(changes) else None
            n = sum(when <= x and (end is None or x < end) for x in touches.get(d.primary_contact_id, []))
            expected[d.opportunity_id, when] = (end, *s, n)
    got = {(r[0], pd.Timestamp(r[1])): (r[2] and pd.Timestamp(r[2]), *tuple(r)[3:]) for r in jobs.deal_history(spark, base).collect()}
    assert got == expected


def plain_sessions(touches, gap):
    out = {}
    for contact, own in touches.sort_values(["touchpoint_timestamp", "touchpoint_id"]).groupby("contact_id"):
        rows, start = list(own.itertuples()), 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i].touchpoint_timestamp - rows[i - 1].touchpoint_timestamp > gap:
                part = rows[start:i]
                out[contact, part[0].touchpoint_timestamp] = (
                    part[-1].touchpoint_timestamp, len(part), len({r.channel for r in part}), part[-1].channel)
                start = i
    return out


def session_rows(df):
    return {(r["contact_id"], pd.Timestamp(r["session_start"])): (
        pd.Timestamp(r["session_end"]), r["touches"], r["channels"], r["last_channel"]) for r in df.collect()}


def test_sessions(spark, base):
    t = load_tables(spark, base)
    for gap in (dt.timedelta(days=7), dt.timedelta(hours=5)):
        got = sessions.touch_sessions(prepare.distinct_touches(t.touchpoints), gap)
        assert session_rows(got) == plain_sessions(distinct_touches(t), gap)


def shuffled_parts(df, n):
    """The rows in any order in `n` parts, some of them in two."""
    part = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(part == i).union(df.where((part == i - 1) & (F.xxhash64(df.columns[0]) % 3 == 0))) for i in range(n)]

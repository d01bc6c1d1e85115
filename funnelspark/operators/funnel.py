"""Funnel conversion and stage durations.

Counts come from one scan and one grouped aggregate of the contacts. Duration statistics are computed
from a (stage, days, count) histogram: its size is bounded by the number of distinct stay lengths, so
exact percentiles, NTILE edges and box-plot fences never sort the stays themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions import dates, text
from funnelspark.functions.numeric import count_if, growth_pct, ratio, rounded
from funnelspark.operators import prepare

FUNNEL_COUNTS = (("mqls", "has_mql"), ("sqls", "has_sql"), ("sals", "has_sal"), ("opps", "has_opp"),
                 ("won", "won"))


def stage_counts(prefix: str = "") -> list[Column]:
    """Aggregates leads, mqls, sqls, sals, opps and won over `prepare.contact_facts` rows."""
    return [F.count(F.lit(1)).alias(f"{prefix}leads")] + [
        count_if(F.col(flag)).alias(f"{prefix}{name}") for name, flag in FUNNEL_COUNTS]


def funnel_waterfall(contacts: DataFrame) -> DataFrame:
    """One row: stage totals, step conversion rates and lead-to-won rate (4 decimals)."""
    agg = prepare.contact_facts(contacts).agg(*stage_counts())
    return agg.select(
        "leads", "mqls", "sqls", "sals", "opps", "won",
        rounded(ratio("mqls", "leads"), 4).alias("lead_to_mql"),
        rounded(ratio("sqls", "mqls"), 4).alias("mql_to_sql"),
        rounded(ratio("sals", "sqls"), 4).alias("sql_to_sal"),
        rounded(ratio("opps", "sals"), 4).alias("sal_to_opp"),
        rounded(ratio("won", "opps"), 4).alias("opp_to_won"),
        rounded(ratio("won", "leads"), 4).alias("overall"),
    )


def _with_won_revenue(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Contact facts with the contact's won deal amounts (sum and count of non-null amounts)."""
    rev = prepare.won_revenue_by_contact(opportunities)
    return prepare.contact_facts(contacts).join(rev, "contact_id", "left")


def funnel_by_source(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per lead source: stage counts, three rates, won revenue and mean deal, ranked by revenue."""
    c = _with_won_revenue(contacts, opportunities).withColumn("lead_source", text.lead_source())
    agg = c.groupBy("lead_source").agg(
        *stage_counts(), F.sum("won_amount").alias("_rev"), F.sum("won_amount_n").alias("_n"))
    rank = F.rank().over(Window.orderBy(F.coalesce(F.col("_rev"), F.lit(0.0)).desc()))
    return agg.select(
        "lead_source", "leads", "mqls", "sqls", "sals", "opps", "won",
        rounded(ratio("mqls", "leads"), 4).alias("lead_to_mql"),
        rounded(ratio("sqls", "mqls"), 4).alias("mql_to_sql"),
        rounded(ratio("won", "opps"), 4).alias("win_rate"),
        rounded(F.coalesce(F.col("_rev"), F.lit(0.0)), 0).alias("total_revenue"),
        rounded(ratio("_rev", "_n"), 0).alias("avg_deal"),
        rank.cast("int").alias("revenue_rank"),
    )


def conversion_by_source(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per lead source: contacts, MQLs, opportunities, wins, rates, revenue, mean deal and rank."""
    c = _with_won_revenue(contacts, opportunities).withColumn("lead_source", text.lead_source())
    agg = c.groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("total_contacts"), count_if(F.col("has_mql")).alias("mql_contacts"),
        count_if(F.col("has_opp")).alias("opp_contacts"), count_if(F.col("won")).alias("won_contacts"),
        F.sum("won_amount").alias("_rev"), F.sum("won_amount_n").alias("_n"))
    rank = F.rank().over(Window.orderBy(F.coalesce(F.col("_rev"), F.lit(0.0)).desc()))
    return agg.select(
        "lead_source", "total_contacts", "mql_contacts", "opp_contacts", "won_contacts",
        rounded(ratio("mql_contacts", "total_contacts"), 4).alias("mql_rate"),
        rounded(ratio("won_contacts", "opp_contacts"), 4).alias("win_rate"),
        rounded(ratio("opp_contacts", "mql_contacts"), 4).alias("mql_to_opp_rate"),
        rounded(F.coalesce(F.col("_rev"), F.lit(0.0)), 0).alias("attributed_revenue"),
        rounded(ratio("_rev", "_n"), 0).alias("avg_deal_size"),
        rank.cast("int").alias("revenue_rank"),
    )


def monthly_counts(contacts: DataFrame, as_of=None) -> DataFrame:
    """Per creation month: new_leads, mqls, sqls, opps, won (milestones counted in the creation month)."""
    c = prepare.contact_facts(contacts)
    if as_of is not None:
        c = c.filter(F.col("created_date") <= F.lit(as_of))
    return (c.groupBy(dates.month_key("created_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_leads"), count_if(F.col("has_mql")).alias("mqls"),
                 count_if(F.col("has_sql")).alias("sqls"), count_if(F.col("has_opp")).alias("opps"),
                 count_if(F.col("won")).alias("won")))


def monthly_funnel(contacts: DataFrame) -> DataFrame:
    """Per creation month: counts and month-over-month growth of MQLs and opportunities (1 decimal)."""
    m = monthly_counts(contacts)
    w = Window.orderBy("month")
    prev_mqls, prev_opps = F.lag("mqls").over(w), F.lag("opps").over(w)
    return m.select(
        "month", "new_leads", "mqls", "sqls", "opps", F.col("won").alias("closed_won"),
        prev_mqls.alias("prev_mqls"),
        rounded(growth_pct(F.col("mqls"), prev_mqls), 1).alias("mql_mom_pct"),
        rounded(growth_pct(F.col("opps"), prev_opps), 1).alias("opp_mom_pct"),
    )


def funnel_snapshot(contacts: DataFrame) -> DataFrame:
    """Contacts per canonical current status with share of all contacts, in funnel order."""
    status = text.canonical("lead_status", settings.STATUSES, "Unknown", spaces_as_underscores=False)
    counts = contacts.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("count"))
    order = F.coalesce(
        F.element_at(F.create_map(*[x for i, s in enumerate(settings.STATUSES[:8])
                                    for x in (F.lit(s), F.lit(i + 1))]), F.col("status")), F.lit(9))
    return counts.select(
        "status", "count",
        rounded(F.lit(100.0) * F.col("count") / F.sum("count").over(Window.partitionBy()), 1).alias("pct"),
        order.cast("int").alias("sort_order"))


def funnel_stage_health(contacts: DataFrame) -> DataFrame:
    """One row per funnel stage: share of all leads, step rate and a colour band."""
    w = funnel_waterfall(contacts)
    stages = [("New_Lead", "leads"), ("MQL", "mqls"), ("SQL", "sqls"), ("SAL", "sals"),
              ("Opportunity", "opps"), ("Closed_Won", "won")]
    rows = []
    for i, (name, col) in enumerate(stages):
        prev = F.lit(None).cast("long") if i == 0 else F.col(stages[i - 1][1])
        step = F.lit(1.0) if i == 0 else ratio(F.col(col), prev)
        rows.append(F.struct(F.lit(name).alias("stage"), F.col(col).alias("count"),
                             ratio(F.col(col), F.col("leads")).alias("share_of_leads"),
                             step.alias("step_rate"), F.lit(i).alias("_o")))
    out = w.select(F.inline(F.array(*rows)))
    band = (F.when(F.col("step_rate") >= 0.5, "green").when(F.col("step_rate") >= 0.25, "orange")
            .otherwise("red"))
    return out.select("stage", "count", "share_of_leads", "step_rate", band.alias("band"))


def funnel_summary(contacts: DataFrame) -> DataFrame:
    """Month × stage: lead counts, conversion from the previous stage and the stage's mean days."""
    c = prepare.contact_facts(contacts)
    stages = [("New_Lead", None), ("MQL", "has_mql"), ("SQL", "has_sql"), ("SAL", "has_sal"),
              ("Opportunity", "has_opp"), ("Closed_Won", "won")]
    agg = c.groupBy(dates.month_key("created_date").alias("month")).agg(
        *[(F.count(F.lit(1)) if flag is None else count_if(F.col(flag))).alias(f"_c{i}")
          for i, (_, flag) in enumerate(stages)])
    rows = []
    for i, (name, _) in enumerate(stages):
        conv = F.lit(None).cast("double") if i == 0 else rounded(ratio(f"_c{i}", f"_c{i - 1}"), 4)
        rows.append(F.struct(F.lit(name).alias("stage"), F.col(f"_c{i}").alias("count"),
                             conv.alias("conversion_rate")))
    long = agg.select("month", F.inline(F.array(*rows)))
    means = (stays(contacts).groupBy(F.col("stage_name").alias("stage"))
             .agg(rounded(F.avg("days_in_stage"), 1).alias("avg_days_in_stage")))
    return long.join(F.broadcast(means), "stage", "left").select(
        "month", "stage", "count", "conversion_rate", "avg_days_in_stage")


# ---------------------------------------------------------------------------------------- durations

def stays(contacts: DataFrame) -> DataFrame:
    """Stage stays with a known, non-negative length."""
    h = prepare.stage_history(contacts)
    return h.filter(F.col("days_in_stage").isNotNull() & (F.col("days_in_stage") >= 0))


def duration_histogram(contacts: DataFrame, stages=settings.ACTIVE_STAGES) -> DataFrame:
    """(stage_name, days, count) over stays of the given stages."""
    return (stays(contacts).filter(F.col("stage_name").isin(*stages))
            .groupBy("stage_name", F.col("days_in_stage").alias("days"))
            .agg(F.count(F.lit(1)).alias("count")))


def tile_edges(hist: DataFrame, tiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Per stage: n, mean and, for each name → (tile t of k), the smallest days in that NTILE tile.

    With n rows in k tiles (the first n mod k one row larger), tile t starts at rank
    (t−1)·⌊n/k⌋ + min(t−1, n mod k) + 1; its smallest value is the first whose cumulative count reaches
    that rank, NULL when the rank exceeds n.
    """
    w = Window.partitionBy("stage_name").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    h = (hist.withColumn("_cum", F.sum("count").over(w))
         .withColumn("_n", F.sum("count").over(Window.partitionBy("stage_name"))))
    aggs = [F.first("_n").alias("n"),
            (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("mean")]
    for name, (t, k) in tiles.items():
        start = ((t - 1) * F.floor(F.col("_n") / k) + F.least(F.lit(t - 1), F.col("_n") % k) + 1)
        aggs.append(F.min(F.when(F.col("_cum") >= start, F.col("days"))).cast("int").alias(name))
    return h.groupBy("stage_name").agg(*aggs)


def stage_duration_tiles(contacts: DataFrame) -> DataFrame:
    """Per stage from MQL on: stays, mean days and the lower edges of the 2-, 4- and 10-tile splits."""
    hist = duration_histogram(contacts, settings.ACTIVE_STAGES[1:])
    e = tile_edges(hist, {"median_approx": (1, 2), "p75_days": (3, 4), "p90_days": (9, 10)})
    return e.select("stage_name", F.col("n").cast("long"), rounded("mean", 1).alias("avg_days"),
                    "median_approx", "p75_days", "p90_days")


def stage_duration_histogram(contacts: DataFrame, cap: int = 120) -> DataFrame:
    """Stays per (stage, days) up to `cap` days, with each stage's uncapped mean and tile 90th edge."""
    hist = duration_histogram(contacts)
    e = tile_edges(hist, {"p90_days": (9, 10)})
    return (hist.filter(F.col("days") <= cap)
            .join(F.broadcast(e.select("stage_name", rounded("mean", 1).alias("avg_days"), "p90_days")),
                  "stage_name")
            .select("stage_name", F.col("days").cast("int").alias("days_in_stage"),
                    F.col("count").cast("long"), "avg_days", "p90_days"))


def percentiles(hist: DataFrame, ps=(0.5, 0.75, 0.9)) -> DataFrame:
    """Per stage: n, mean and exact linearly interpolated percentiles from a (stage, days, count) histogram."""
    return hist.groupBy("stage_name").agg(
        F.sum("count").alias("n"),
        (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("mean"),
        F.percentile(F.col("days"), list(ps), F.col("count")).alias("_p"))


def stage_bottlenecks(contacts: DataFrame, thresholds: dict[str, int] | None = None) -> DataFrame:
    """Stages whose exact median stay exceeds its threshold in days, and by how much."""
    thresholds = thresholds or settings.BOTTLENECK_THRESHOLDS
    hist = duration_histogram(contacts, tuple(thresholds))
    p = percentiles(hist, (0.5,))
    limits = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(v))])
    out = p.select("stage_name", F.col("_p")[0].alias("median_days"),
                   F.element_at(limits, F.col("stage_name")).alias("threshold_days"))
    return out.select(
        "stage_name", "median_days", F.col("threshold_days").cast("int"),
        F.when(F.col("median_days") > F.col("threshold_days"), "BOTTLENECK").otherwise("OK").alias("status"),
        (F.col("median_days") - F.col("threshold_days")).alias("excess_days"))


def stage_exits(contacts: DataFrame) -> DataFrame:
    """Per stage: exits, disqualified and recycled exits with their shares (2 decimals)."""
    h = prepare.stage_history(contacts).filter(F.col("exit_reason").isNotNull())
    agg = h.groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("total_exits"),
        count_if(F.col("exit_reason") == "Disqualified").alias("disqualified"),
        count_if(F.col("exit_reason") == "Recycled").alias("recycled"))
    return agg.select("stage_name", "total_exits", "disqualified", "recycled",
                      rounded(F.lit(100.0) * F.col("disqualified") / F.col("total_exits"), 2).alias("disqualified_pct"),
                      rounded(F.lit(100.0) * F.col("recycled") / F.col("total_exits"), 2).alias("recycled_pct"))


def stage_duration_box(contacts: DataFrame, cap: int = 120) -> DataFrame:
    """Box-plot statistics of stays up to `cap` days: quartiles, mean, 1.5 IQR whiskers, outliers."""
    hist = duration_histogram(contacts).filter(F.col("days") <= cap)
    q = percentiles(hist, (0.25, 0.5, 0.75)).select(
        "stage_name", "n", "mean", F.col("_p")[0].alias("q1"), F.col("_p")[1].alias("median"),
        F.col("_p")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    inside = (F.col("days") >= F.col("_lo")) & (F.col("days") <= F.col("_hi"))
    fences = (hist.join(F.broadcast(q.select("stage_name", "_lo", "_hi")), "stage_name")
              .groupBy("stage_name")
              .agg(F.min(F.when(F.col("days") >= F.col("_lo"), F.col("days"))).alias("whisker_low"),
                   F.max(F.when(F.col("days") <= F.col("_hi"), F.col("days"))).alias("whisker_high"),
                   F.sum(F.when(~inside, F.col("count")).otherwise(0)).alias("outliers")))
    return q.join(fences, "stage_name").select(
        "stage_name", F.col("n").cast("long"), "q1", "median", "q3", "mean",
        F.col("whisker_low").cast("int"), F.col("whisker_high").cast("int"),
        F.col("outliers").cast("long"))


def stage_duration_percentiles(contacts: DataFrame) -> DataFrame:
    """Per active stage: stays, mean and exact interpolated 50th, 75th and 90th percentile days."""
    p = percentiles(duration_histogram(contacts))
    return p.select("stage_name", F.col("n").cast("long"), F.col("mean").alias("mean_days"),
                    F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p75"), F.col("_p")[2].alias("p90"))


def stage_duration_quantiles_approx(contacts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per active stage: approximate 50/75/90th percentile days (rank error ≤ n / accuracy).

    Uses the mergeable quantile sketch behind `percentile_approx`, one pass with bounded memory per
    stage, for stage histories too large for exact ranks.
    """
    s = stays(contacts).filter(F.col("stage_name").isin(*settings.ACTIVE_STAGES))
    agg = s.groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days_in_stage", [0.5, 0.75, 0.9], accuracy).alias("_p"))
    return agg.select("stage_name", "n", F.col("_p")[0].cast("int").alias("p50"),
                      F.col("_p")[1].cast("int").alias("p75"), F.col("_p")[2].cast("int").alias("p90"))


def slowest_stages(contacts: DataFrame) -> DataFrame:
    """Mean days (1 decimal) and volume per stage, slowest first."""
    agg = stays(contacts).groupBy("stage_name").agg(F.avg("days_in_stage").alias("_mean"),
                                                   F.count(F.lit(1)).alias("volume"))
    return agg.select("stage_name", rounded("_mean", 1).alias("avg_days"), "volume",
                      F.rank().over(Window.orderBy(F.col("_mean").desc())).cast("int").alias("slowness_rank"))

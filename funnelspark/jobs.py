"""Runnable jobs: each takes a session and the folder holding the CRM tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Every job reads the whole tables it needs
(lazily, with declared schemas) and hands them to the analysis in `funnelspark.operators`; nothing is
collected except where a job writes output and reports what it wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from funnelspark import session, settings
from funnelspark.operators import (attribution, change_points, cohorts, deal_history as history, deal_walk, executive,
                                   funnel, journeys, leads, overlap, people, prepare, quality, reach, reports, revenue,
                                   scenarios, shapley, survival, velocity)
from funnelspark.plans import runs
from funnelspark.plans.longform import sections_to_long
from funnelspark.sources.tables import load_tables

AS_OF = settings.DEFAULT_AS_OF


def _t(spark: SparkSession, path: str):
    return load_tables(spark, path)


def _cot(spark, path):
    t = _t(spark, path)
    return t.contacts, t.opportunities, t.touchpoints


# ----------------------------------------------------------------------------------------- attribution

def won_journeys(spark: SparkSession, path: str) -> DataFrame:
    return prepare.won_journeys(*_cot(spark, path))


def first_touch(spark: SparkSession, path: str) -> DataFrame:
    return attribution.first_touch(*_cot(spark, path))


def last_touch(spark: SparkSession, path: str) -> DataFrame:
    return attribution.last_touch(*_cot(spark, path))


def linear(spark: SparkSession, path: str) -> DataFrame:
    return attribution.linear(*_cot(spark, path))


def time_decay(spark: SparkSession, path: str) -> DataFrame:
    return attribution.time_decay(*_cot(spark, path))


def time_decay_pre_conversion(spark: SparkSession, path: str) -> DataFrame:
    return attribution.time_decay_pre_conversion(*_cot(spark, path))


def position_based(spark: SparkSession, path: str) -> DataFrame:
    return attribution.position_based(*_cot(spark, path))


def conversion_features(spark: SparkSession, path: str) -> DataFrame:
    return attribution.conversion_features(*_cot(spark, path))


def conversion_coefficients(spark: SparkSession, path: str) -> DataFrame:
    return attribution.conversion_coefficients(*_cot(spark, path))


def data_driven(spark: SparkSession, path: str) -> DataFrame:
    return attribution.data_driven(*_cot(spark, path))


def all_models(spark: SparkSession, path: str) -> DataFrame:
    return attribution.all_models(*_cot(spark, path))


def channel_comparison(spark: SparkSession, path: str) -> DataFrame:
    return attribution.channel_comparison(*_cot(spark, path))


def model_agreement(spark: SparkSession, path: str) -> DataFrame:
    return attribution.model_agreement(*_cot(spark, path))


def model_variance(spark: SparkSession, path: str) -> DataFrame:
    return attribution.model_variance(*_cot(spark, path))


def first_last_touch(spark: SparkSession, path: str) -> DataFrame:
    return attribution.first_last_touch(*_cot(spark, path))


def rule_model_comparison(spark: SparkSession, path: str) -> DataFrame:
    return attribution.rule_model_comparison(*_cot(spark, path))


def attribution_run(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """All models' credit, also written with the matrix and agreement score under `output`
    (default: a new folder under the session's shared checkpoint folder)."""
    output = output or session.scratch_folder(spark, "attribution_run")
    return runs.attribution_run(*_cot(spark, path), output=output)


# --------------------------------------------------------------------------------------------- revenue

def channel_spend(spark: SparkSession, path: str) -> DataFrame:
    return revenue.channel_spend(_t(spark, path).touchpoints)


def channel_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.channel_revenue(*_cot(spark, path))


def channel_model_roas(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return revenue.channel_model_roas(*_cot(spark, path), as_of=as_of)


def campaign_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return revenue.campaign_revenue(t.contacts, t.opportunities, t.touchpoints, t.campaigns)


def top_campaigns(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    t = _t(spark, path)
    return revenue.top_campaigns(t.contacts, t.opportunities, t.touchpoints, t.campaigns, k)


def content_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.content_revenue(*_cot(spark, path))


def monthly_channel_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_channel_revenue(*_cot(spark, path))


def top_campaigns_linear(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    t = _t(spark, path)
    return revenue.top_campaigns_linear(t.contacts, t.opportunities, t.touchpoints, t.campaigns, k)


def revenue_run(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return runs.revenue_run(t.contacts, t.opportunities, t.touchpoints, t.campaigns)


# ---------------------------------------------------------------------------------------------- funnel

def funnel_waterfall(spark: SparkSession, path: str) -> DataFrame:
    return funnel.funnel_waterfall(_t(spark, path).contacts)


def funnel_by_source(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return funnel.funnel_by_source(t.contacts, t.opportunities)


def conversion_by_source(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return funnel.conversion_by_source(t.contacts, t.opportunities)


def stage_duration_tiles(spark: SparkSession, path: str) -> DataFrame:
    return funnel.stage_duration_tiles(_t(spark, path).contacts)


def stage_bottlenecks(spark: SparkSession, path: str) -> DataFrame:
    return funnel.stage_bottlenecks(_t(spark, path).contacts)


def monthly_funnel(spark: SparkSession, path: str) -> DataFrame:
    return funnel.monthly_funnel(_t(spark, path).contacts)


def stage_exits(spark: SparkSession, path: str) -> DataFrame:
    return funnel.stage_exits(_t(spark, path).contacts)


def funnel_summary(spark: SparkSession, path: str) -> DataFrame:
    return funnel.funnel_summary(_t(spark, path).contacts)


def stage_duration_histogram(spark: SparkSession, path: str) -> DataFrame:
    return funnel.stage_duration_histogram(_t(spark, path).contacts)


def stage_duration_box(spark: SparkSession, path: str) -> DataFrame:
    return funnel.stage_duration_box(_t(spark, path).contacts)


def funnel_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return funnel.funnel_snapshot(_t(spark, path).contacts)


def funnel_stage_health(spark: SparkSession, path: str) -> DataFrame:
    return funnel.funnel_stage_health(_t(spark, path).contacts)


def stage_duration_quantiles_approx(spark: SparkSession, path: str) -> DataFrame:
    return funnel.stage_duration_quantiles_approx(_t(spark, path).contacts)


def funnel_run(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return runs.funnel_run(t.contacts, t.opportunities)


# ------------------------------------------------------------------------------------------- prepare

def derive_lead_status(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return prepare.derive_lead_status(t.contacts, t.opportunities)


def stage_history(spark: SparkSession, path: str) -> DataFrame:
    return prepare.stage_history(_t(spark, path).contacts)


def flag_touches(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return prepare.flag_touches(t.contacts, t.touchpoints)


def derive_opportunities(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return prepare.derive_opportunities(t.opportunities, t.contacts)


def account_revenue_tier(spark: SparkSession, path: str) -> DataFrame:
    return prepare.account_revenue_tier(_t(spark, path).accounts)


def enrich_touches(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return prepare.enrich_touches(t.touchpoints, t.campaigns)


def first_touch_channel(spark: SparkSession, path: str) -> DataFrame:
    return prepare.first_touch_channel(_t(spark, path).touchpoints)


# -------------------------------------------------------------------------------------------- velocity

def lead_velocity_rate(spark: SparkSession, path: str) -> DataFrame:
    return velocity.lead_velocity_rate(_t(spark, path).contacts)


def deal_velocity(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return velocity.deal_velocity(t.opportunities, t.accounts)


def stage_duration_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return funnel.stage_duration_percentiles(_t(spark, path).contacts)


def stage_transitions(spark: SparkSession, path: str) -> DataFrame:
    return velocity.stage_transitions(_t(spark, path).contacts)


def acceleration_index(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return velocity.acceleration_index(_t(spark, path).contacts, as_of)


def time_to_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return velocity.time_to_revenue(t.contacts, t.touchpoints)


def time_to_revenue_by_channel(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return velocity.time_to_revenue_by_channel(t.contacts, t.touchpoints)


def marketing_sourced_deals(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return velocity.marketing_sourced_deals(t.opportunities, t.touchpoints)


def velocity_run(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return runs.velocity_run(t.accounts, t.contacts, t.opportunities, t.touchpoints)


# --------------------------------------------------------------------------------------------- cohorts

def acquisition_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.acquisition_cohorts(_t(spark, path).contacts)


def cohort_conversion_curves(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_conversion_curves(_t(spark, path).contacts)


def channel_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.channel_cohorts(*_cot(spark, path))


def cohort_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return cohorts.cohort_revenue(t.contacts, t.opportunities)


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return cohorts.cohort_retention(t.contacts, t.touchpoints)


def cohort_months_to_stage(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_months_to_stage(_t(spark, path).contacts)


def best_worst_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.best_worst_cohorts(_t(spark, path).contacts)


def cohort_channel_mix(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return cohorts.cohort_channel_mix(t.contacts, t.touchpoints)


def cohort_revenue_by_month(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return cohorts.cohort_revenue_by_month(t.contacts, t.opportunities)


def cohort_payback(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_payback(*_cot(spark, path))


def icp_tier_cohorts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return cohorts.icp_tier_cohorts(t.contacts, t.accounts)


def cohort_run(spark: SparkSession, path: str) -> DataFrame:
    return runs.cohort_run(*_cot(spark, path))


# ------------------------------------------------------------------------------------------- executive

def kpi_summary(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return executive.kpi_summary(t.contacts, t.opportunities)


def quarterly_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return executive.quarterly_revenue(t.contacts, t.opportunities)


def top_industries(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return executive.top_industries(t.accounts, t.contacts, t.opportunities)


def product_performance(spark: SparkSession, path: str) -> DataFrame:
    return executive.product_performance(_t(spark, path).opportunities)


def deal_forecast(spark: SparkSession, path: str) -> DataFrame:
    return executive.deal_forecast(_t(spark, path).opportunities)


def segment_performance(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return executive.segment_performance(t.accounts, t.contacts, t.opportunities)


def kpi_cards(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return executive.kpi_cards(t.contacts, t.opportunities)


def key_insights(spark: SparkSession, path: str) -> DataFrame:
    return executive.key_insights(*_cot(spark, path))


def kpi_deltas(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    t = _t(spark, path)
    return executive.kpi_deltas(t.contacts, t.opportunities, as_of)


def mql_rolling_average(spark: SparkSession, path: str) -> DataFrame:
    return executive.mql_rolling_average(_t(spark, path).contacts)


def drop_alerts(spark: SparkSession, path: str) -> DataFrame:
    return executive.drop_alerts(_t(spark, path).contacts)


def funnel_by_segment(spark: SparkSession, path: str, start: _dt.date | None = None,
                      end: _dt.date | None = None) -> DataFrame:
    t = _t(spark, path)
    return executive.funnel_by_segment(t.contacts, t.accounts, t.touchpoints, start, end)


def dashboard_data(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return runs.dashboard_data(t.accounts, t.contacts, t.opportunities, t.touchpoints, t.campaigns)


# --------------------------------------------------------------------------------------------- reports

def daily_mqls(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return reports.daily_mqls(_t(spark, path).contacts, as_of)


def recent_mqls(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return reports.recent_mqls(_t(spark, path).contacts, as_of)


def weekly_funnel(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return reports.weekly_funnel(_t(spark, path).contacts, as_of)


def month_vs_prior(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return reports.month_vs_prior(_t(spark, path).contacts, as_of)


def recent_velocity(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return reports.recent_velocity(_t(spark, path).contacts, as_of)


def slowest_stages(spark: SparkSession, path: str) -> DataFrame:
    return funnel.slowest_stages(_t(spark, path).contacts)


def first_touch_performance(spark: SparkSession, path: str) -> DataFrame:
    return reports.first_touch_performance(*_cot(spark, path))


def _report(spark, name, sections, output):
    from funnelspark.sources import extracts

    output = output or session.scratch_folder(spark, f"{name}_report")
    extracts.write_report(sections, output, name)
    return sections_to_long(sections)


def daily_report(spark: SparkSession, path: str, as_of: _dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """The daily report in long form; its sections and refresh time are written under `output`."""
    t = _t(spark, path)
    return _report(spark, "daily", reports.daily_report(t.contacts, t.opportunities, as_of), output)


def weekly_report(spark: SparkSession, path: str, as_of: _dt.date = AS_OF, output: str | None = None) -> DataFrame:
    t = _t(spark, path)
    sections = reports.weekly_report(t.contacts, t.opportunities, t.touchpoints, t.campaigns, as_of)
    return _report(spark, "weekly", sections, output)


def monthly_report(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    t = _t(spark, path)
    return _report(spark, "monthly", reports.monthly_report(t.contacts, t.opportunities, t.touchpoints), output)


# --------------------------------------------------------------------------------------------- quality

def table_freshness(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return quality.table_freshness({name: getattr(t, name) for name in quality.FRESHNESS_COLUMNS})


def date_ranges(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return quality.date_ranges(t.contacts, t.touchpoints, t.opportunities)


def lead_source_distribution(spark: SparkSession, path: str) -> DataFrame:
    return quality.lead_source_distribution(_t(spark, path).contacts)


def touch_volume(spark: SparkSession, path: str) -> DataFrame:
    return quality.touch_volume(_t(spark, path).touchpoints)


def null_profile(spark: SparkSession, path: str) -> DataFrame:
    return quality.null_profile(_t(spark, path).contacts)


def revenue_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return quality.revenue_reconciliation(*_cot(spark, path))


def unattributable_wins(spark: SparkSession, path: str) -> DataFrame:
    return quality.unattributable_wins(*_cot(spark, path))


# ------------------------------------------------------------------------------------------ sinks, I/O

def ingest_conformed_tables(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Validate the raw tables, write conformed and quarantined tables under `output`, report counts."""
    from funnelspark.sources import ingest

    output = output or session.scratch_folder(spark, "conformed")
    return ingest.ingest_conformed_tables(spark, path, output)


def export_extracts(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write the eight dashboard extracts as CSV folders under `output` and report each outcome.

    All are tried; if any failed, the job then fails with an `ExtractError` that holds the report.
    """
    from funnelspark.sources import extracts

    output = output or session.scratch_folder(spark, "extracts")
    return extracts.export_extracts(_t(spark, path), output)


def export_reports(spark: SparkSession, path: str, as_of: _dt.date = AS_OF, output: str | None = None) -> DataFrame:
    """Write every daily, weekly and monthly report section as a CSV under `output`."""
    from funnelspark.sources import extracts

    output = output or session.scratch_folder(spark, "reports")
    return extracts.export_reports(_t(spark, path), output, as_of)


def extract_profile(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Profile the eight extracts stored under `folder`; without one, export them first to a new folder."""
    from funnelspark.sources import extracts

    if folder is None:
        folder = session.scratch_folder(spark, "extracts")
        extracts.export_extracts(_t(spark, path), folder, strict=True)
    return extracts.extract_profile(spark, folder)


def campaign_budget_pacing(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return revenue.campaign_budget_pacing(t.campaigns, t.touchpoints, AS_OF)


def lead_duplicates(spark: SparkSession, path: str) -> DataFrame:
    return quality.lead_duplicates(_t(spark, path).contacts)


# ------------------------------------------------------------------------------- further attribution and leads

def attribution_scenarios(spark: SparkSession, path: str, models=scenarios.SCENARIOS) -> DataFrame:
    return scenarios.attribution_scenarios(*_cot(spark, path), models)


def account_attribution(spark: SparkSession, path: str) -> DataFrame:
    return scenarios.account_attribution(*_cot(spark, path))


def markov_attribution(spark: SparkSession, path: str) -> DataFrame:
    return scenarios.markov_attribution(*_cot(spark, path))


def attribution_refresh(spark: SparkSession, path: str, previous: _dt.datetime = _dt.datetime(2025, 12, 1),
                        current: _dt.datetime = _dt.datetime(2026, 1, 1), output: str | None = None) -> DataFrame:
    """Channel credit refreshed with what arrived since `previous`, also written to the new folder `output`."""
    t = _t(spark, path)
    credit = scenarios.attribution_refresh(t.contacts, t.opportunities, t.deal_updates, t.touchpoints, previous, current)
    return session.stored(credit, output or session.scratch_folder(spark, "attribution_refresh"))


def _filter_extract(extract: DataFrame, output: str | None, name: str) -> DataFrame:
    """Store the extract as a table and as CSV with a header in the new folder `output`; return the table."""
    output = output or session.scratch_folder(extract.sparkSession, name)
    table = session.stored(extract, f"{output}/table")
    table.write.option("header", True).csv(f"{output}/csv")
    return table


def attribution_filter_extract(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    extract = scenarios.attribution_filter_extract(*_cot(spark, path), _t(spark, path).campaigns)
    return _filter_extract(extract, output, "attribution_filter_extract")


def funnel_filter_extract(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    t = _t(spark, path)
    return _filter_extract(leads.funnel_filter_extract(t.accounts, t.contacts, t.opportunities), output,
                           "funnel_filter_extract")


def lead_scores(spark: SparkSession, path: str) -> DataFrame:
    return leads.lead_scores(*_cot(spark, path), session.scratch_folder(spark, "conversion_features"))


def merge_duplicate_leads(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """One lead per person; the tables under the surviving ids are written to the new folder `output`."""
    return leads.merge_duplicate_leads(*_cot(spark, path), output or session.scratch_folder(spark, "merged_leads"))


def monthly_deal_walk(spark: SparkSession, path: str, last_month: _dt.date = _dt.date(2025, 12, 1)) -> DataFrame:
    t = _t(spark, path)
    return deal_walk.monthly_deal_walk(t.opportunities, t.deal_updates, last_month)


def stage_survival(spark: SparkSession, path: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return survival.stage_survival(_t(spark, path).contacts, as_of)


def similar_leads(spark: SparkSession, path: str) -> DataFrame:
    return people.similar_leads(_t(spark, path).contacts)


def reach_sketches(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Leads reached per month, channel and campaign type, and over all of each, from summaries stored in `output`."""
    t = _t(spark, path)
    output = output or session.scratch_folder(spark, "reach")
    reach.store_reach(t.touchpoints, t.campaigns, output)
    return reach.reach_cube(reach.read_reach(spark, output))


def deal_history(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Periods of every deal with their touches; `output` gets them, and each touch with its deal's stage and amount."""
    t = _t(spark, path)
    output = output or session.scratch_folder(spark, "deal_history")
    periods = session.stored(history.deal_periods(t.opportunities, t.deal_updates), f"{output}/periods")
    touches = session.stored(history.touches_with_deals(periods, t.touchpoints), f"{output}/touches")
    return history.with_touches(periods, touches)


def shapley_attribution(spark: SparkSession, path: str) -> DataFrame:
    return shapley.shapley_attribution(*_cot(spark, path))


def campaign_overlap(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return overlap.campaign_overlap(t.campaigns, t.contacts, t.touchpoints)


def journey_patterns(spark: SparkSession, path: str, min_percent: float = 1.0) -> DataFrame:
    return journeys.journey_patterns(*_cot(spark, path), session.scratch_folder(spark, "journey_patterns"), min_percent)


def lead_score_backtest(spark: SparkSession, path: str, split: _dt.date = _dt.date(2025, 1, 1),
                        days: int = 30) -> DataFrame:
    return leads.lead_score_backtest(*_cot(spark, path), session.scratch_folder(spark, "backtest"), split, days)


def metric_change_points(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return change_points.metric_change_points(t.contacts, t.touchpoints)


def nightly_refresh(spark: SparkSession, path: str, published: str | None = None) -> DataFrame:
    """This night's results; the table `published` is replaced by them if revenue reconciles."""
    t = _t(spark, path)
    return runs.nightly_refresh(t.contacts, t.opportunities, t.deal_updates, t.touchpoints, t.campaigns,
                                published or session.scratch_folder(spark, "published"))

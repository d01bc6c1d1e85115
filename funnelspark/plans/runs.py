"""Entry points that bundle several analyses into one long result.

Each run returns its sections in long form, (section, row_key, metric, value), so one table holds
results of different shapes. The attribution run also writes its companion tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from funnelspark import settings
from funnelspark.operators import attribution, cohorts, executive, funnel, prepare, quality, revenue, velocity
from funnelspark.plans.longform import sections_to_long
from funnelspark.session import scratch_folder, stored
from funnelspark.sources import versions
from funnelspark.sources.deals import apply_deal_updates, current_deals


def attribution_run(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                    output: str | None = None) -> DataFrame:
    """All six models' channel credit; with `output`, also writes the credit, the channel × model
    matrix and the agreement score as Parquet tables under that folder.

    The stacked credit is a few rows per channel, so it is materialised once and the matrix and the
    score are derived from the stored rows rather than by recomputing the journeys.
    """
    models = attribution.all_models(contacts, opportunities, touchpoints)
    if output is None:
        return models
    spark = contacts.sparkSession
    base = output.rstrip("/")
    models.write.mode("overwrite").parquet(f"{base}/channel_credit")
    stored = spark.read.parquet(f"{base}/channel_credit")
    attribution.channel_comparison_from(stored).write.mode("overwrite").parquet(f"{base}/channel_matrix")
    attribution.model_agreement_from(stored).write.mode("overwrite").parquet(f"{base}/model_agreement")
    return stored


def funnel_run(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Waterfall, stage duration tiles, monthly funnel and conversion by source, in long form."""
    return sections_to_long({
        "waterfall": (funnel.funnel_waterfall(contacts), []),
        "durations": (funnel.stage_duration_tiles(contacts), ["stage_name"]),
        "monthly": (funnel.monthly_funnel(contacts), ["month"]),
        "by_source": (funnel.conversion_by_source(contacts, opportunities), ["lead_source"]),
    })


def velocity_run(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame,
                 touchpoints: DataFrame) -> DataFrame:
    """Lead velocity, deal velocity, duration percentiles, time to revenue and deal sourcing, long form."""
    return sections_to_long({
        "lvr": (velocity.lead_velocity_rate(contacts), ["month"]),
        "deal_velocity": (velocity.deal_velocity(opportunities, accounts),
                          ["company_size", "industry", "product_line"]),
        "durations": (funnel.stage_duration_percentiles(contacts), ["stage_name"]),
        "time_to_revenue": (velocity.time_to_revenue(contacts, touchpoints), []),
        "marketing": (velocity.marketing_sourced_deals(opportunities, touchpoints), ["type"]),
    })


def cohort_run(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Acquisition cohorts and first-touch channel cohorts, long form."""
    return sections_to_long({
        "acquisition": (cohorts.acquisition_cohorts(contacts), ["cohort_month"]),
        "channel": (cohorts.channel_cohorts(contacts, opportunities, touchpoints), ["channel"]),
    })


def revenue_run(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                campaigns: DataFrame) -> DataFrame:
    """Channel revenue table, campaign revenue and content revenue, long form.

    The touches of won journeys are picked and de-duplicated once, for campaigns and content alike.
    """
    deals = prepare.won_deals(contacts, opportunities)
    won = stored(prepare.touches_of(deals, touchpoints), scratch_folder(contacts.sparkSession, "won_touches"))
    return sections_to_long({
        "channel": (revenue.channel_revenue(contacts, opportunities, touchpoints), ["channel"]),
        "campaign": (revenue.campaign_revenue(contacts, opportunities, won, campaigns), ["campaign_id"]),
        "content": (revenue.content_revenue(contacts, opportunities, won), ["content_asset"]),
    })


def dashboard_frames(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame,
                     touchpoints: DataFrame, campaigns: DataFrame,
                     as_of: _dt.date = settings.DEFAULT_AS_OF) -> dict[str, tuple[DataFrame, list[str]]]:
    """The frames behind the funnel, attribution, velocity and cohort dashboards, keyed by name.

    The attribution models are computed and stored once, for the matrix, the ROAS table and the score.
    """
    models = stored(attribution.all_models(contacts, opportunities, touchpoints),
                    scratch_folder(contacts.sparkSession, "models"))
    spend = revenue.channel_spend(touchpoints)
    return {
        "funnel.waterfall": (funnel.funnel_waterfall(contacts), []),
        "funnel.monthly": (funnel.monthly_funnel(contacts), ["month"]),
        "funnel.by_source": (funnel.funnel_by_source(contacts, opportunities), ["lead_source"]),
        "funnel.stage_health": (funnel.funnel_stage_health(contacts), ["stage"]),
        "funnel.duration_box": (funnel.stage_duration_box(contacts), ["stage_name"]),
        "attribution.matrix": (attribution.channel_comparison_from(models), ["channel"]),
        "attribution.roas": (revenue.channel_model_roas_from(models, spend, as_of), ["channel", "model"]),
        "attribution.agreement": (attribution.model_agreement_from(models), []),
        "velocity.lvr": (velocity.lead_velocity_rate(contacts), ["month"]),
        "velocity.time_to_revenue": (velocity.time_to_revenue_by_channel(contacts, touchpoints), ["channel"]),
        "velocity.deal_velocity": (velocity.deal_velocity(opportunities, accounts),
                                   ["company_size", "industry", "product_line"]),
        "cohorts.acquisition": (cohorts.acquisition_cohorts(contacts), ["cohort_month"]),
        "cohorts.curves": (cohorts.cohort_conversion_curves(contacts), ["cohort_month", "m"]),
        "cohorts.channel": (cohorts.channel_cohorts(contacts, opportunities, touchpoints), ["channel"]),
    }


def dashboard_data(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame,
                   touchpoints: DataFrame, campaigns: DataFrame,
                   as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """All dashboard frames in one long result."""
    return sections_to_long(dashboard_frames(accounts, contacts, opportunities, touchpoints, campaigns, as_of))


def nightly_refresh(contacts: DataFrame, opportunities: DataFrame, deal_updates: DataFrame, touchpoints: DataFrame,
                    campaigns: DataFrame, published: str, tolerance_pct: float = 5.0) -> DataFrame:
    """KPIs, channel credit, top campaigns and their checks from the raw feeds, in long form.

    Deal edits are applied first, and all sections see the deals as edited. The table `published` (see
    `sources.versions`) gets all sections at once, and only where the revenue credited by time decay is within
    `tolerance_pct` % of won revenue. Otherwise it stays as it was. The result is this run's in either case: its 'checks'
    section tells whether it was published.
    """
    spark = contacts.sparkSession
    folder = scratch_folder(spark, "nightly")
    deals = stored(current_deals(apply_deal_updates(opportunities, deal_updates)[0]), f"{folder}/deals")
    touches = stored(prepare.touches_of(prepare.won_deals(contacts, deals), touchpoints), f"{folder}/won_touches")
    credit = stored(attribution.credit_by_channel(attribution.channel_journeys(contacts, deals, touches),
                                                  ["time_decay", "linear"]), f"{folder}/credit")
    checks = stored(quality.revenue_reconciliation_from(credit, deals, tolerance_pct), f"{folder}/checks")
    result = stored(sections_to_long({
        "kpis": (executive.kpi_summary(contacts, deals), []),
        "channels": (credit.where("model = 'time_decay'"), ["channel"]),
        "campaigns": (revenue.top_campaigns_linear(contacts, deals, touches, campaigns), ["campaign_name"]),
        "checks": (checks, ["model"]),
    }), f"{folder}/result")
    if not checks.where("model = 'time_decay' and passed").isEmpty():
        versions.write(result, published)
    return result

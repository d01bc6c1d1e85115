"""Plain SQL statements of what the analyses return, for checking the Spark plans.

Each constant is one self-contained DuckDB query over the raw tables registered as views under their
table names. They are written independently of the Spark code: journeys use row_number/count windows,
tiles use NTILE and percentiles use quantile_cont, where the Spark plans use aggregates and
histograms. Shared pieces (normalisation, de-duplicated touches, won deals) are composed as CTEs.
"""

from __future__ import annotations

from funnelspark import settings


def _canonical(expr: str, words, default: str, spaces: bool = True) -> str:
    key = f"lower(replace(trim({expr}), ' ', '_'))" if spaces else f"lower(trim({expr}))"
    whens = " ".join(f"WHEN '{w.lower()}' THEN '{w}'" for w in words)
    dflt = f"'{default}'" if default is not None else "NULL"
    return f"(CASE {key} {whens} ELSE {dflt} END)"


def _channel(expr: str) -> str:
    return _canonical(expr, settings.CHANNELS, "Unknown")


WON = "coalesce(lower(trim(lead_status)) = 'closed_won', false)"

TOUCHES = f"""touches AS (
  SELECT touchpoint_id, min(contact_id) AS contact_id, min(campaign_id) AS campaign_id,
         {_channel('min(channel)')} AS channel, min(touchpoint_timestamp) AS ts,
         min(cost) AS cost, min(content_asset) AS content_asset, min(touchpoint_type) AS touchpoint_type
  FROM touchpoints GROUP BY touchpoint_id)"""

DEALS = """deals AS (
  SELECT o.opportunity_id, o.primary_contact_id AS contact_id, coalesce(o.amount, 0) AS amount,
         c.opportunity_date AS conv_date, c.closed_date
  FROM opportunities o JOIN contacts c ON c.contact_id = o.primary_contact_id
  WHERE o.closed_won AND c.opportunity_date IS NOT NULL)"""

JOURNEY = """journey AS (
  SELECT d.opportunity_id, d.contact_id, d.amount, d.conv_date, d.closed_date, t.touchpoint_id, t.channel,
         t.campaign_id, t.ts, t.cost, t.content_asset,
         row_number() OVER (PARTITION BY d.opportunity_id ORDER BY t.ts, t.touchpoint_id) AS rn,
         count(*) OVER (PARTITION BY d.opportunity_id) AS n,
         date_diff('day', CAST(t.ts AS DATE), d.conv_date) AS age
  FROM deals d JOIN touches t ON t.contact_id = d.contact_id)"""

WEIGHTS = """weights AS (
  SELECT *,
    CASE WHEN rn = 1 THEN 1.0 ELSE 0.0 END AS w_first,
    CASE WHEN rn = n THEN 1.0 ELSE 0.0 END AS w_last,
    1.0 / n AS w_linear,
    CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5 WHEN rn = 1 OR rn = n THEN 0.4 ELSE 0.2 / (n - 2) END AS w_position,
    pow(2.0, -greatest(age, 0) / 7.0)
      / sum(pow(2.0, -greatest(age, 0) / 7.0)) OVER (PARTITION BY opportunity_id) AS w_decay,
    pow(2.0, -age / 7.0) / sum(pow(2.0, -age / 7.0)) OVER (PARTITION BY opportunity_id) AS w_signed
  FROM journey)"""

ATTRIBUTION = f"WITH {TOUCHES},\n{DEALS},\n{JOURNEY},\n{WEIGHTS}"


def _credit(model: str, weight: str) -> str:
    return f"""{ATTRIBUTION}
SELECT channel, sum(amount * {weight}) AS attributed_revenue, count(DISTINCT contact_id) AS conversions,
       '{model}' AS model
FROM weights WHERE {weight} > 0 GROUP BY channel"""


FIRST_TOUCH_SQL = _credit("first_touch", "w_first")
LAST_TOUCH_SQL = _credit("last_touch", "w_last")
LINEAR_SQL = _credit("linear", "w_linear")
TIME_DECAY_SQL = _credit("time_decay", "w_decay")
POSITION_BASED_SQL = _credit("position_based", "w_position")

TIME_DECAY_PRE_CONVERSION_SQL = f"""WITH {TOUCHES},\n{DEALS},\n{JOURNEY},
pre AS (SELECT *, pow(2.0, -age / 7.0) / sum(pow(2.0, -age / 7.0)) OVER (PARTITION BY opportunity_id) AS w
        FROM journey WHERE age >= 0)
SELECT channel, round(sum(w), 4) AS weight_sum, round(sum(amount * w), 0) AS attributed_revenue,
       count(DISTINCT contact_id) AS contacts
FROM pre GROUP BY channel"""

WON_JOURNEYS_SQL = f"""WITH {TOUCHES},\n{DEALS},\n{JOURNEY}
SELECT opportunity_id, contact_id, amount, conv_date, touchpoint_id, channel, campaign_id,
       ts AS touchpoint_timestamp, CAST(rn AS INTEGER) AS rn, CAST(n AS INTEGER) AS n,
       CAST(age AS INTEGER) AS age_days
FROM journey"""

FIRST_LAST_TOUCH_SQL = f"""WITH {TOUCHES},\n{DEALS},\n{JOURNEY}
SELECT channel,
       sum(CASE WHEN rn = 1 THEN amount ELSE 0 END) AS ft_revenue,
       sum(CASE WHEN rn = 1 THEN 1 ELSE 0 END) AS ft_conversions,
       sum(CASE WHEN rn = n THEN amount ELSE 0 END) AS lt_revenue,
       sum(CASE WHEN rn = n THEN 1 ELSE 0 END) AS lt_conversions
FROM journey GROUP BY channel"""

RULE_MODEL_COMPARISON_SQL = f"""{ATTRIBUTION}
SELECT channel,
       round(sum(amount * w_first), 0) AS first_touch, round(sum(amount * w_last), 0) AS last_touch,
       round(sum(amount * w_linear), 0) AS linear, round(sum(amount * w_signed), 0) AS time_decay,
       round(sum(amount * w_position), 0) AS position_based, sum(coalesce(cost, 0)) AS spend,
       round(sum(amount * w_signed) / nullif(sum(coalesce(cost, 0)), 0), 2) AS roas
FROM weights GROUP BY channel"""

CHANNEL_SPEND_SQL = f"""WITH {TOUCHES}
SELECT channel, round(sum(coalesce(cost, 0)), 0) AS total_spend FROM touches GROUP BY channel"""

CAMPAIGN_REVENUE_SQL = f"""{ATTRIBUTION}
SELECT w.campaign_id, any_value(cp.campaign_name) AS campaign_name, any_value(cp.channel) AS channel,
       round(sum(w.amount * w.w_signed), 0) AS attributed_revenue,
       round(sum(coalesce(w.cost, 0)), 0) AS campaign_cost, count(DISTINCT w.contact_id) AS contacts,
       round(sum(w.amount * w.w_signed) / nullif(sum(coalesce(w.cost, 0)), 0), 2) AS roi
FROM weights w LEFT JOIN campaigns cp ON cp.campaign_id = w.campaign_id
WHERE w.campaign_id IS NOT NULL GROUP BY w.campaign_id"""

CONTENT_REVENUE_SQL = f"""WITH {TOUCHES},\n{DEALS},
cj AS (SELECT d.opportunity_id, d.contact_id, d.amount, t.content_asset,
              date_diff('day', CAST(t.ts AS DATE), d.conv_date) AS age
       FROM deals d JOIN touches t ON t.contact_id = d.contact_id WHERE t.content_asset IS NOT NULL),
cw AS (SELECT *, pow(2.0, -age / 7.0) / sum(pow(2.0, -age / 7.0)) OVER (PARTITION BY opportunity_id) AS w FROM cj),
agg AS (SELECT content_asset, sum(amount * w) AS rev, count(DISTINCT contact_id) AS contacts_influenced
        FROM cw GROUP BY content_asset)
SELECT content_asset, round(rev, 0) AS attributed_revenue, contacts_influenced,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM agg"""

MONTHLY_CHANNEL_REVENUE_SQL = f"""WITH {TOUCHES},\n{DEALS},
mj AS (SELECT d.opportunity_id, d.amount, d.closed_date, t.channel,
              date_diff('day', CAST(t.ts AS DATE), d.closed_date) AS age
       FROM deals d JOIN touches t ON t.contact_id = d.contact_id WHERE d.closed_date IS NOT NULL),
mw AS (SELECT *, pow(2.0, -age / 7.0) / sum(pow(2.0, -age / 7.0)) OVER (PARTITION BY opportunity_id) AS w FROM mj)
SELECT strftime(closed_date, '%Y-%m') AS close_month, channel, round(sum(amount * w), 0) AS revenue
FROM mw GROUP BY 1, 2"""

TOP_CAMPAIGNS_LINEAR_SQL = f"""{ATTRIBUTION}
SELECT cp.campaign_name, round(sum(w.amount * w.w_linear), 0) AS attributed_revenue,
       count(DISTINCT w.contact_id) AS contacts
FROM weights w LEFT JOIN campaigns cp ON cp.campaign_id = w.campaign_id
GROUP BY cp.campaign_name
ORDER BY sum(w.amount * w.w_linear) DESC, cp.campaign_name ASC NULLS LAST LIMIT 10"""

CONVERSION_FEATURES_SQL = f"""WITH {TOUCHES},
winners AS (SELECT DISTINCT primary_contact_id AS contact_id FROM opportunities WHERE closed_won)
SELECT t.contact_id, count(*) AS touch_count, count(DISTINCT t.channel) AS distinct_channels,
       CAST(max(CASE WHEN t.channel = 'Paid_Search' THEN 1 ELSE 0 END) AS INTEGER) AS paid_search,
       CAST(max(CASE WHEN t.channel = 'Events' THEN 1 ELSE 0 END) AS INTEGER) AS events,
       CAST(max(CASE WHEN t.channel = 'Webinar' THEN 1 ELSE 0 END) AS INTEGER) AS webinar,
       CAST(max(CASE WHEN t.channel = 'Email' THEN 1 ELSE 0 END) AS INTEGER) AS email,
       CAST(CASE WHEN w.contact_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS converted
FROM touches t LEFT JOIN winners w ON w.contact_id = t.contact_id
GROUP BY t.contact_id, w.contact_id"""

# ------------------------------------------------------------------------------------------- funnel

FACTS = f"cf AS (SELECT *, {WON} AS won FROM contacts)"
WON_REV = """rev AS (SELECT primary_contact_id AS contact_id, sum(amount) AS won_amount, count(amount) AS won_n
        FROM opportunities WHERE closed_won GROUP BY 1)"""
_SOURCE = _canonical("lead_source", settings.LEAD_SOURCES, "Unknown")

FUNNEL_WATERFALL_SQL = f"""WITH {FACTS},
a AS (SELECT count(*) AS leads, count(mql_date) AS mqls, count(sql_date) AS sqls, count(sal_date) AS sals,
             count(opportunity_date) AS opps, count(*) FILTER (WHERE won) AS won FROM cf)
SELECT leads, mqls, sqls, sals, opps, won,
       round(mqls / nullif(leads, 0), 4) AS lead_to_mql, round(sqls / nullif(mqls, 0), 4) AS mql_to_sql,
       round(sals / nullif(sqls, 0), 4) AS sql_to_sal, round(opps / nullif(sals, 0), 4) AS sal_to_opp,
       round(won / nullif(opps, 0), 4) AS opp_to_won, round(won / nullif(leads, 0), 4) AS overall
FROM a"""

FUNNEL_BY_SOURCE_SQL = f"""WITH {FACTS},\n{WON_REV},
s AS (SELECT cf.*, {_SOURCE} AS src, rev.won_amount, rev.won_n FROM cf LEFT JOIN rev USING (contact_id)),
a AS (SELECT src, count(*) AS leads, count(mql_date) AS mqls, count(sql_date) AS sqls, count(sal_date) AS sals,
             count(opportunity_date) AS opps, count(*) FILTER (WHERE won) AS won,
             sum(won_amount) AS r, sum(won_n) AS k FROM s GROUP BY src)
SELECT src AS lead_source, leads, mqls, sqls, sals, opps, won,
       round(mqls / nullif(leads, 0), 4) AS lead_to_mql, round(sqls / nullif(mqls, 0), 4) AS mql_to_sql,
       round(won / nullif(opps, 0), 4) AS win_rate, round(coalesce(r, 0), 0) AS total_revenue,
       round(r / nullif(k, 0), 0) AS avg_deal,
       CAST(rank() OVER (ORDER BY coalesce(r, 0) DESC) AS INTEGER) AS revenue_rank
FROM a"""

CONVERSION_BY_SOURCE_SQL = f"""WITH {FACTS},\n{WON_REV},
s AS (SELECT cf.*, {_SOURCE} AS src, rev.won_amount, rev.won_n FROM cf LEFT JOIN rev USING (contact_id)),
a AS (SELECT src, count(*) AS t, count(mql_date) AS m, count(opportunity_date) AS o,
             count(*) FILTER (WHERE won) AS w, sum(won_amount) AS r, sum(won_n) AS k FROM s GROUP BY src)
SELECT src AS lead_source, t AS total_contacts, m AS mql_contacts, o AS opp_contacts, w AS won_contacts,
       round(m / nullif(t, 0), 4) AS mql_rate, round(w / nullif(o, 0), 4) AS win_rate,
       round(o / nullif(m, 0), 4) AS mql_to_opp_rate, round(coalesce(r, 0), 0) AS attributed_revenue,
       round(r / nullif(k, 0), 0) AS avg_deal_size,
       CAST(rank() OVER (ORDER BY coalesce(r, 0) DESC) AS INTEGER) AS revenue_rank
FROM a"""

MONTHLY = f"""{FACTS},
m AS (SELECT strftime(created_date, '%Y-%m') AS month, count(*) AS new_leads, count(mql_date) AS mqls,
             count(sql_date) AS sqls, count(opportunity_date) AS opps, count(*) FILTER (WHERE won) AS won
      FROM cf GROUP BY 1)"""

MONTHLY_FUNNEL_SQL = f"""WITH {MONTHLY}
SELECT month, new_leads, mqls, sqls, opps, won AS closed_won, lag(mqls) OVER w AS prev_mqls,
       round(100.0 * (mqls - lag(mqls) OVER w) / nullif(lag(mqls) OVER w, 0), 1) AS mql_mom_pct,
       round(100.0 * (opps - lag(opps) OVER w) / nullif(lag(opps) OVER w, 0), 1) AS opp_mom_pct
FROM m WINDOW w AS (ORDER BY month)"""

LEAD_VELOCITY_RATE_SQL = f"""WITH {MONTHLY}
SELECT month, new_leads, mqls, sqls, opps, won,
       100.0 * (mqls - lag(mqls) OVER w) / nullif(lag(mqls) OVER w, 0) AS mqls_lvr_pct,
       100.0 * (sqls - lag(sqls) OVER w) / nullif(lag(sqls) OVER w, 0) AS sqls_lvr_pct,
       100.0 * (opps - lag(opps) OVER w) / nullif(lag(opps) OVER w, 0) AS opps_lvr_pct,
       100.0 * (won - lag(won) OVER w) / nullif(lag(won) OVER w, 0) AS won_lvr_pct
FROM m WINDOW w AS (ORDER BY month)"""

STAGES = """sh_raw AS (
  SELECT contact_id, account_id, lead_status, closed_date, 'New_Lead' AS stage_name, 0 AS idx, created_date AS d FROM contacts
  UNION ALL SELECT contact_id, account_id, lead_status, closed_date, 'MQL', 1, mql_date FROM contacts WHERE mql_date IS NOT NULL
  UNION ALL SELECT contact_id, account_id, lead_status, closed_date, 'SQL', 2, sql_date FROM contacts WHERE sql_date IS NOT NULL
  UNION ALL SELECT contact_id, account_id, lead_status, closed_date, 'SAL', 3, sal_date FROM contacts WHERE sal_date IS NOT NULL
  UNION ALL SELECT contact_id, account_id, lead_status, closed_date, 'Opportunity', 4, opportunity_date FROM contacts
            WHERE opportunity_date IS NOT NULL),
sh_e AS (SELECT *, max(d) OVER (PARTITION BY contact_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   AS entered_date FROM sh_raw),
sh AS (SELECT *, lead(entered_date) OVER (PARTITION BY contact_id ORDER BY idx) AS nxt,
              lower(trim(lead_status)) AS st FROM sh_e),
sh_x AS (SELECT contact_id, account_id, stage_name, entered_date,
           CASE WHEN nxt IS NOT NULL THEN nxt
                WHEN (st = 'recycled' AND stage_name = 'MQL') OR (st = 'disqualified' AND stage_name = 'SQL')
                THEN coalesce(closed_date, entered_date + 30) END AS exited_date,
           CASE WHEN nxt IS NOT NULL THEN 'Converted'
                WHEN st = 'recycled' AND stage_name = 'MQL' THEN 'Recycled'
                WHEN st = 'disqualified' AND stage_name = 'SQL' THEN 'Disqualified' END AS exit_reason
         FROM sh),
stage_history AS (SELECT contact_id, account_id, stage_name, entered_date, exited_date,
                         CAST(date_diff('day', entered_date, exited_date) AS INTEGER) AS days_in_stage, exit_reason
                  FROM sh_x),
stays AS (SELECT stage_name, days_in_stage AS d FROM stage_history WHERE days_in_stage >= 0)"""

STAGE_HISTORY_SQL = f"WITH {STAGES}\nSELECT * FROM stage_history"

STAGE_EXITS_SQL = f"""WITH {STAGES}
SELECT stage_name, count(*) AS total_exits,
       count(*) FILTER (WHERE exit_reason = 'Disqualified') AS disqualified,
       count(*) FILTER (WHERE exit_reason = 'Recycled') AS recycled,
       round(100.0 * count(*) FILTER (WHERE exit_reason = 'Disqualified') / count(*), 2) AS disqualified_pct,
       round(100.0 * count(*) FILTER (WHERE exit_reason = 'Recycled') / count(*), 2) AS recycled_pct
FROM stage_history WHERE exit_reason IS NOT NULL GROUP BY stage_name"""

STAGE_DURATION_TILES_SQL = f"""WITH {STAGES},
t AS (SELECT stage_name, d, ntile(2) OVER w AS t2, ntile(4) OVER w AS t4, ntile(10) OVER w AS t10
      FROM stays WHERE stage_name IN ('MQL', 'SQL', 'SAL', 'Opportunity', 'Negotiation')
      WINDOW w AS (PARTITION BY stage_name ORDER BY d))
SELECT stage_name, count(*) AS n, round(avg(d), 1) AS avg_days,
       CAST(min(d) FILTER (WHERE t2 = 1) AS INTEGER) AS median_approx,
       CAST(min(d) FILTER (WHERE t4 = 3) AS INTEGER) AS p75_days,
       CAST(min(d) FILTER (WHERE t10 = 9) AS INTEGER) AS p90_days
FROM t GROUP BY stage_name"""

STAGE_DURATION_HISTOGRAM_SQL = f"""WITH {STAGES},
t AS (SELECT stage_name, d, ntile(10) OVER (PARTITION BY stage_name ORDER BY d) AS t10 FROM stays),
s AS (SELECT stage_name, round(avg(d), 1) AS avg_days, CAST(min(d) FILTER (WHERE t10 = 9) AS INTEGER) AS p90_days
      FROM t GROUP BY stage_name)
SELECT h.stage_name, CAST(h.d AS INTEGER) AS days_in_stage, count(*) AS count, any_value(s.avg_days) AS avg_days,
       any_value(s.p90_days) AS p90_days
FROM stays h JOIN s USING (stage_name) WHERE h.d <= 120 GROUP BY h.stage_name, h.d"""

STAGE_DURATION_PERCENTILES_SQL = f"""WITH {STAGES}
SELECT stage_name, count(*) AS n, avg(d) AS mean_days, quantile_cont(d, 0.5) AS p50,
       quantile_cont(d, 0.75) AS p75, quantile_cont(d, 0.9) AS p90
FROM stays GROUP BY stage_name"""

STAGE_BOTTLENECKS_SQL = f"""WITH {STAGES},
th(stage_name, threshold_days) AS (VALUES ('MQL', 25), ('SQL', 14), ('SAL', 20), ('Opportunity', 60)),
m AS (SELECT stage_name, quantile_cont(d, 0.5) AS median_days FROM stays GROUP BY stage_name)
SELECT m.stage_name, median_days, CAST(threshold_days AS INTEGER) AS threshold_days,
       CASE WHEN median_days > threshold_days THEN 'BOTTLENECK' ELSE 'OK' END AS status,
       median_days - threshold_days AS excess_days
FROM m JOIN th USING (stage_name)"""

STAGE_DURATION_BOX_SQL = f"""WITH {STAGES},
b AS (SELECT stage_name, d FROM stays WHERE d <= 120),
q AS (SELECT stage_name, count(*) AS n, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
             quantile_cont(d, 0.75) AS q3, avg(d) AS mean FROM b GROUP BY stage_name)
SELECT q.stage_name, any_value(q.n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(mean) AS mean,
       CAST(min(d) FILTER (WHERE d >= q1 - 1.5 * (q3 - q1)) AS INTEGER) AS whisker_low,
       CAST(max(d) FILTER (WHERE d <= q3 + 1.5 * (q3 - q1)) AS INTEGER) AS whisker_high,
       count(*) FILTER (WHERE d < q1 - 1.5 * (q3 - q1) OR d > q3 + 1.5 * (q3 - q1)) AS outliers
FROM b JOIN q USING (stage_name) GROUP BY q.stage_name"""

SLOWEST_STAGES_SQL = f"""WITH {STAGES},
a AS (SELECT stage_name, avg(d) AS m, count(*) AS volume FROM stays GROUP BY stage_name)
SELECT stage_name, round(m, 1) AS avg_days, volume, CAST(rank() OVER (ORDER BY m DESC) AS INTEGER) AS slowness_rank
FROM a"""

STAGE_TRANSITIONS_SQL = f"""WITH {STAGES}
SELECT s1.stage_name AS from_stage, s2.stage_name AS to_stage, count(*) AS transitions,
       avg(s1.days_in_stage) AS avg_days, CAST(min(s1.days_in_stage) AS INTEGER) AS min_days
FROM stage_history s1 JOIN stage_history s2
  ON s2.contact_id = s1.contact_id
 AND s2.entered_date = (SELECT min(s3.entered_date) FROM stage_history s3
                        WHERE s3.contact_id = s1.contact_id AND s3.entered_date > s1.entered_date)
GROUP BY 1, 2"""

FUNNEL_SNAPSHOT_SQL = f"""WITH s AS (
  SELECT {_canonical('lead_status', settings.STATUSES, 'Unknown', spaces=False)} AS status FROM contacts),
a AS (SELECT status, count(*) AS count FROM s GROUP BY status)
SELECT status, count, round(100.0 * count / sum(count) OVER (), 1) AS pct,
       CAST(CASE status {' '.join(f"WHEN '{w}' THEN {i + 1}" for i, w in enumerate(settings.STATUSES[:8]))}
            ELSE 9 END AS INTEGER) AS sort_order
FROM a"""

FUNNEL_SUMMARY_SQL = f"""WITH {STAGES},
{FACTS},
m AS (SELECT strftime(created_date, '%Y-%m') AS month, count(*) AS c0, count(mql_date) AS c1, count(sql_date) AS c2,
             count(sal_date) AS c3, count(opportunity_date) AS c4, count(*) FILTER (WHERE won) AS c5
      FROM cf GROUP BY 1),
l AS (SELECT month, 'New_Lead' AS stage, c0 AS count, NULL::DOUBLE AS conversion_rate FROM m
      UNION ALL SELECT month, 'MQL', c1, round(c1 / nullif(c0, 0), 4) FROM m
      UNION ALL SELECT month, 'SQL', c2, round(c2 / nullif(c1, 0), 4) FROM m
      UNION ALL SELECT month, 'SAL', c3, round(c3 / nullif(c2, 0), 4) FROM m
      UNION ALL SELECT month, 'Opportunity', c4, round(c4 / nullif(c3, 0), 4) FROM m
      UNION ALL SELECT month, 'Closed_Won', c5, round(c5 / nullif(c4, 0), 4) FROM m),
d AS (SELECT stage_name AS stage, round(avg(d), 1) AS avg_days_in_stage FROM stays GROUP BY stage_name)
SELECT l.month, l.stage, l.count, l.conversion_rate, d.avg_days_in_stage FROM l LEFT JOIN d USING (stage)"""

# ----------------------------------------------------------------------------------------- velocity

FIRST = f"""first AS (
  SELECT contact_id, touchpoint_id, {_channel('channel')} AS channel, touchpoint_timestamp AS first_touch_at
  FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY touchpoint_timestamp, touchpoint_id) AS r
        FROM touchpoints) WHERE r = 1)"""

FIRST_TOUCH_CHANNEL_SQL = f"WITH {FIRST}\nSELECT * FROM first"

DEAL_VELOCITY_SQL = """WITH a AS (
  SELECT acc.company_size, acc.industry, o.product_line, count(*) AS n_opps,
         avg(CASE WHEN o.closed_won THEN 1.0 ELSE 0.0 END) AS win_rate, avg(o.amount) AS avg_deal,
         avg(date_diff('day', o.created_date, o.close_date)) AS avg_days
  FROM opportunities o JOIN accounts acc USING (account_id) GROUP BY 1, 2, 3)
SELECT *, n_opps * win_rate * avg_deal / nullif(avg_days, 0) AS deal_velocity FROM a"""

TTR = f"""{FIRST},
w AS (SELECT c.contact_id, date_diff('day', CAST(f.first_touch_at AS DATE), c.closed_date) AS days, f.channel
      FROM contacts c JOIN first f USING (contact_id) WHERE {WON} AND c.closed_date IS NOT NULL)"""

TIME_TO_REVENUE_SQL = f"WITH {TTR}\nSELECT round(avg(days), 1) AS avg_days, count(*) AS n FROM w"

TIME_TO_REVENUE_BY_CHANNEL_SQL = f"""WITH {TTR}
SELECT channel, count(*) AS n, round(avg(days), 1) AS avg_days, CAST(min(days) AS INTEGER) AS min_days,
       CAST(max(days) AS INTEGER) AS max_days FROM w GROUP BY channel"""

MARKETING_SOURCED_DEALS_SQL = f"""WITH {FIRST},
anym AS (SELECT contact_id, bool_or({_channel('channel')} <> 'Outbound_Sales') AS any_m FROM touchpoints GROUP BY 1),
k AS (SELECT o.*, CASE WHEN f.channel <> 'Outbound_Sales' THEN 'Marketing_Sourced'
                       WHEN a.any_m THEN 'Marketing_Influenced' ELSE 'Sales_Only' END AS type
      FROM opportunities o LEFT JOIN first f ON f.contact_id = o.primary_contact_id
      LEFT JOIN anym a ON a.contact_id = o.primary_contact_id)
SELECT type, count(*) AS opps, round(coalesce(sum(amount), 0), 0) AS deal_value,
       round(avg(CASE WHEN closed_won THEN 1.0 ELSE 0.0 END), 3) AS win_rate, round(avg(amount), 0) AS avg_deal
FROM k GROUP BY type"""

ACCELERATION_INDEX_SQL = """WITH a AS (
  SELECT count(*) FILTER (WHERE mql_date BETWEEN DATE '2026-01-15' - 30 AND DATE '2026-01-15') AS recent_mqls,
         count(*) FILTER (WHERE mql_date >= DATE '2026-01-15' - 90 AND mql_date < DATE '2026-01-15' - 30) AS prior_mqls
  FROM contacts)
SELECT recent_mqls, prior_mqls, round(3.0 * recent_mqls / nullif(prior_mqls, 0), 3) AS index FROM a"""

# ------------------------------------------------------------------------------------------ cohorts

MEMBERS = f"""{FACTS},
mem AS (SELECT *, strftime(mql_date, '%Y-%m') AS cohort_month FROM cf WHERE mql_date IS NOT NULL)"""

ACQUISITION_COHORTS_SQL = f"""WITH {MEMBERS},
a AS (SELECT cohort_month, count(*) AS s, count(sql_date) AS q, count(opportunity_date) AS o,
             count(*) FILTER (WHERE won) AS w FROM mem GROUP BY 1)
SELECT cohort_month, s AS cohort_size, q AS sql_count, o AS opp_count, w AS won_count,
       round(q / s, 4) AS mql_to_sql_rate, round(o / s, 4) AS mql_to_opp_rate, round(w / s, 4) AS mql_to_won_rate
FROM a"""

COHORT_CONVERSION_CURVES_SQL = f"""WITH {MEMBERS},
x AS (SELECT mem.*, m, CAST(mql_date + to_months(CAST(m AS INTEGER)) AS DATE) AS h
      FROM mem CROSS JOIN range(0, 13) r(m)),
a AS (SELECT cohort_month, CAST(m AS INTEGER) AS m, count(*) AS cohort_size,
             count(*) FILTER (WHERE sql_date <= h) AS sql_by, count(*) FILTER (WHERE opportunity_date <= h) AS opp_by,
             count(*) FILTER (WHERE won AND closed_date <= h) AS won_by FROM x GROUP BY 1, 2)
SELECT *, sql_by / cohort_size AS sql_rate, opp_by / cohort_size AS opp_rate, won_by / cohort_size AS won_rate FROM a"""

COHORT_REVENUE_SQL = f"""WITH {MEMBERS},\n{WON_REV},
a AS (SELECT cohort_month, count(*) AS cohort_size, coalesce(sum(won_amount), 0) AS r, sum(won_n) AS k,
             count(*) FILTER (WHERE won) AS won_contacts FROM mem LEFT JOIN rev USING (contact_id) GROUP BY 1)
SELECT cohort_month, cohort_size, round(r, 0) AS won_revenue, round(r / nullif(k, 0), 0) AS avg_deal, won_contacts,
       round(r / cohort_size, 0) AS revenue_per_lead,
       round(sum(r) OVER (ORDER BY cohort_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS cumulative_revenue
FROM a"""

COHORT_RETENTION_SQL = f"""WITH {MEMBERS},
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM mem GROUP BY 1),
act AS (SELECT DISTINCT t.contact_id, mem.cohort_month,
               (year(t.touchpoint_timestamp) * 12 + month(t.touchpoint_timestamp))
               - (year(mem.mql_date) * 12 + month(mem.mql_date)) AS m
        FROM touchpoints t JOIN mem USING (contact_id)),
a AS (SELECT cohort_month, CAST(m AS INTEGER) AS m, count(*) AS active FROM act WHERE m BETWEEN 0 AND 12 GROUP BY 1, 2)
SELECT a.cohort_month, a.m, sz.cohort_size, a.active, round(a.active / sz.cohort_size, 4) AS retention
FROM a JOIN sz USING (cohort_month)"""

COHORT_MONTHS_TO_STAGE_SQL = f"""WITH {MEMBERS}
SELECT contact_id, cohort_month,
       CAST(trunc(date_diff('day', mql_date, sql_date) / 30.0) AS INTEGER) AS months_to_sql,
       CAST(trunc(date_diff('day', mql_date, opportunity_date) / 30.0) AS INTEGER) AS months_to_opp,
       CASE WHEN won THEN CAST(trunc(date_diff('day', mql_date, closed_date) / 30.0) AS INTEGER) END AS months_to_won
FROM mem WHERE sql_date IS NOT NULL"""

COHORT_REVENUE_BY_MONTH_SQL = f"""WITH {MEMBERS}
SELECT mem.cohort_month, strftime(o.close_date, '%Y-%m') AS close_month, sum(coalesce(o.amount, 0)) AS revenue,
       count(*) AS deals
FROM opportunities o JOIN mem ON mem.contact_id = o.primary_contact_id WHERE o.closed_won GROUP BY 1, 2"""

ICP_TIER_COHORTS_SQL = f"""WITH {MEMBERS},
x AS (SELECT mem.*, CASE WHEN a.icp_score >= 70 THEN 'High' WHEN a.icp_score >= 40 THEN 'Medium'
                         WHEN a.icp_score IS NOT NULL THEN 'Low' ELSE 'Unknown' END AS icp_tier
      FROM mem LEFT JOIN accounts a USING (account_id))
SELECT cohort_month, icp_tier, count(*) AS cohort_size, count(sql_date) AS sql_count,
       count(opportunity_date) AS opp_count, count(*) FILTER (WHERE won) AS won_count,
       round(count(*) FILTER (WHERE won) / count(*), 4) AS mql_to_won_rate
FROM x GROUP BY 1, 2"""

CHANNEL_COHORTS_SQL = f"""WITH {FACTS},\n{WON_REV},\n{FIRST},
a AS (SELECT f.channel, count(*) AS s, count(mql_date) AS m, count(sql_date) AS q, count(opportunity_date) AS o,
             count(*) FILTER (WHERE won) AS w, coalesce(sum(won_amount), 0) AS r
      FROM cf JOIN first f USING (contact_id) LEFT JOIN rev USING (contact_id) GROUP BY 1)
SELECT channel, s AS cohort_size, m AS mqls, q AS sqls, o AS opps, w AS won, r AS revenue,
       w / nullif(o, 0) AS win_rate, m / nullif(s, 0) AS mql_rate, r / nullif(s, 0) AS revenue_per_lead
FROM a"""

# ---------------------------------------------------------------------------------------- executive

KPI_SUMMARY_SQL = f"""WITH {FACTS},
c AS (SELECT count(*) AS total_leads, count(mql_date) AS total_mqls, count(sql_date) AS total_sqls,
             count(sal_date) AS total_sals, count(opportunity_date) AS total_opps,
             count(*) FILTER (WHERE won) AS total_won FROM cf),
o AS (SELECT round(coalesce(sum(amount) FILTER (WHERE closed_won), 0), 0) AS total_revenue,
             round(avg(amount) FILTER (WHERE closed_won), 0) AS avg_deal_size,
             count(*) FILTER (WHERE closed_won) AS won_deals,
             count(*) FILTER (WHERE lower(trim(stage)) = 'closed_lost') AS lost_deals FROM opportunities)
SELECT total_leads, total_mqls, total_sqls, total_sals, total_opps, total_won, total_revenue, avg_deal_size,
       won_deals, lost_deals,
       round(total_mqls / nullif(total_leads, 0), 4) AS lead_to_mql, round(total_sqls / nullif(total_mqls, 0), 4) AS mql_to_sql,
       round(total_sals / nullif(total_sqls, 0), 4) AS sql_to_sal, round(total_opps / nullif(total_sals, 0), 4) AS sal_to_opp,
       round(total_won / nullif(total_opps, 0), 4) AS win_rate, round(total_won / nullif(total_leads, 0), 4) AS end_to_end,
       round(total_revenue / nullif(total_mqls, 0), 0) AS revenue_per_mql,
       round(total_revenue / nullif(total_leads, 0), 0) AS revenue_per_lead
FROM c CROSS JOIN o"""

QUARTERLY_REVENUE_SQL = f"""WITH
w AS (SELECT contact_id, year(closed_date) || '-Q' || quarter(closed_date) AS quarter FROM contacts
      WHERE {WON} AND closed_date IS NOT NULL),
d AS (SELECT primary_contact_id AS contact_id, sum(amount) AS r, count(*) AS k FROM opportunities WHERE closed_won GROUP BY 1),
a AS (SELECT quarter, count(*) AS wins, coalesce(sum(r), 0) AS revenue, sum(k) AS k FROM w LEFT JOIN d USING (contact_id) GROUP BY 1)
SELECT quarter, wins, revenue, revenue / nullif(k, 0) AS avg_deal,
       sum(revenue) OVER (ORDER BY quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       lag(revenue) OVER (ORDER BY quarter) AS prior_revenue,
       round(100.0 * (revenue - lag(revenue) OVER (ORDER BY quarter)) / nullif(lag(revenue) OVER (ORDER BY quarter), 0), 1)
         AS growth_pct
FROM a"""

SEGMENT = f"""{FACTS},\n{WON_REV},
seg AS (SELECT cf.*, a.industry, a.company_size, rev.won_amount, rev.won_n
        FROM cf JOIN accounts a USING (account_id) LEFT JOIN rev USING (contact_id))"""

TOP_INDUSTRIES_SQL = f"""WITH {SEGMENT},
a AS (SELECT industry, count(*) AS contacts, count(*) FILTER (WHERE won) AS won_contacts,
             count(opportunity_date) AS opps, coalesce(sum(won_amount), 0) AS won_revenue,
             sum(won_amount) / nullif(sum(won_n), 0) AS avg_deal FROM seg GROUP BY industry),
r AS (SELECT *, round(won_contacts / nullif(opps, 0), 4) AS win_rate,
             CAST(rank() OVER (ORDER BY won_revenue DESC) AS INTEGER) AS revenue_rank FROM a)
SELECT industry, contacts, won_contacts, opps, won_revenue, avg_deal, win_rate, revenue_rank FROM r
WHERE revenue_rank <= 10 ORDER BY won_revenue DESC, industry ASC NULLS LAST LIMIT 10"""

SEGMENT_PERFORMANCE_SQL = f"""WITH {SEGMENT}
SELECT industry, company_size, count(*) AS lead_count, count(mql_date) AS mql_count,
       count(opportunity_date) AS opp_count, count(*) FILTER (WHERE won) AS won_count,
       round(count(*) FILTER (WHERE won) / count(*), 4) AS conversion_rate,
       round(sum(won_amount) / nullif(sum(won_n), 0), 0) AS avg_deal_size,
       round(coalesce(sum(won_amount), 0), 0) AS total_revenue
FROM seg GROUP BY 1, 2"""

PRODUCT_PERFORMANCE_SQL = """SELECT product_line, count(*) AS deals, count(*) FILTER (WHERE closed_won) AS wins,
       round(count(*) FILTER (WHERE closed_won) / count(*), 3) AS win_rate,
       round(coalesce(sum(amount) FILTER (WHERE closed_won), 0), 0) AS won_revenue,
       round(avg(amount) FILTER (WHERE closed_won), 0) AS avg_won_deal,
       round(avg(date_diff('day', created_date, close_date)), 1) AS avg_days_to_close
FROM opportunities GROUP BY product_line"""

DEAL_FORECAST_SQL = """SELECT trim(stage) AS stage, count(*) AS deals, sum(amount) AS value,
       round(avg(win_probability), 3) AS avg_probability, round(sum(amount) * avg(win_probability), 0) AS forecast
FROM opportunities WHERE lower(trim(stage)) NOT IN ('closed_won', 'closed_lost') GROUP BY trim(stage)"""

MQL_ROLLING_AVERAGE_SQL = """WITH c AS (SELECT strftime(mql_date, '%Y-%m') AS month, count(*) AS mqls FROM contacts
                                        WHERE mql_date IS NOT NULL GROUP BY 1),
b AS (SELECT min(month) AS lo, max(month) AS hi FROM c),
g AS (SELECT strftime(d, '%Y-%m') AS month
      FROM b, generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH) s(d)),
x AS (SELECT g.month, coalesce(c.mqls, 0) AS mqls FROM g LEFT JOIN c USING (month))
SELECT month, mqls, avg(mqls) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m FROM x"""

FUNNEL_BY_SEGMENT_SQL = f"""WITH {FACTS},\n{FIRST},
j AS (SELECT cf.*, f.channel, a.industry, a.company_size FROM cf LEFT JOIN first f USING (contact_id)
      LEFT JOIN accounts a USING (account_id)),
s AS (SELECT 'all' AS dimension, 'all' AS value, * FROM j
      UNION ALL SELECT 'channel', coalesce(channel, 'none'), * FROM j
      UNION ALL SELECT 'industry', coalesce(industry, 'Unknown'), * FROM j
      UNION ALL SELECT 'company_size', coalesce(company_size, 'Unknown'), * FROM j)
SELECT dimension, value, count(*) AS leads, count(mql_date) AS mqls, count(sql_date) AS sqls, count(sal_date) AS sals,
       count(opportunity_date) AS opps, count(*) FILTER (WHERE won) AS won,
       count(*) FILTER (WHERE won) / count(*) AS overall
FROM s GROUP BY 1, 2"""

# ------------------------------------------------------------------------------------------ reports

DAILY_MQLS_SQL = """WITH a AS (
  SELECT count(*) FILTER (WHERE mql_date = DATE '2026-01-15') AS today_mqls,
         round(count(*) FILTER (WHERE mql_date BETWEEN DATE '2026-01-15' - 7 AND DATE '2026-01-15' - 1) / 7.0, 1) AS p
  FROM contacts)
SELECT today_mqls, p AS prior_7d_avg, today_mqls - p AS change FROM a"""

RECENT_MQLS_SQL = """WITH m AS (SELECT max(mql_date) AS m FROM contacts WHERE mql_date <= DATE '2026-01-15'),
a AS (SELECT count(*) AS recent_mqls FROM contacts, m WHERE mql_date BETWEEN m.m - 7 AND m.m)
SELECT recent_mqls, round(recent_mqls / 7.0, 1) AS daily_avg FROM a"""

WEEKLY_FUNNEL_SQL = f"""WITH {FACTS},
b AS (SELECT *, CASE WHEN created_date BETWEEN DATE '2026-01-15' - 7 AND DATE '2026-01-15' THEN 'this_week'
                     WHEN created_date >= DATE '2026-01-15' - 14 AND created_date < DATE '2026-01-15' - 7 THEN 'last_week'
                     WHEN created_date >= DATE '2026-01-15' - 28 AND created_date < DATE '2026-01-15' - 14 THEN 'prior_4wk'
                END AS period FROM cf)
SELECT period, count(*) AS leads, count(mql_date) AS mqls, count(opportunity_date) AS opps,
       count(*) FILTER (WHERE won) AS won, round(count(mql_date) / count(*), 3) AS mql_rate,
       round(count(*) FILTER (WHERE won) / nullif(count(opportunity_date), 0), 3) AS win_rate
FROM b WHERE period IS NOT NULL GROUP BY period"""

MONTH_VS_PRIOR_SQL = f"""WITH {FACTS}
SELECT 'mqls' AS metric, count(*) FILTER (WHERE mql_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-15') AS this_month,
       count(*) FILTER (WHERE mql_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS last_month FROM cf
UNION ALL
SELECT 'opportunities', count(*) FILTER (WHERE opportunity_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-15'),
       count(*) FILTER (WHERE opportunity_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') FROM cf
UNION ALL
SELECT 'wins', count(*) FILTER (WHERE won AND closed_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-15'),
       count(*) FILTER (WHERE won AND closed_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') FROM cf"""

RECENT_VELOCITY_SQL = """WITH m AS (SELECT strftime(created_date, '%Y-%m') AS month, count(mql_date) AS mqls,
                                   count(opportunity_date) AS opps FROM contacts
                            WHERE created_date <= DATE '2026-01-15' GROUP BY 1),
g AS (SELECT *, round(100.0 * (mqls - lag(mqls) OVER (ORDER BY month)) / nullif(lag(mqls) OVER (ORDER BY month), 0), 1)
                AS mql_lvr_pct FROM m)
SELECT * FROM g ORDER BY month DESC LIMIT 8"""

FIRST_TOUCH_PERFORMANCE_SQL = f"""WITH {FACTS},\n{WON_REV},\n{FIRST}
SELECT f.channel, count(*) AS leads, count(*) FILTER (WHERE won) AS won, coalesce(sum(won_amount), 0) AS revenue
FROM cf LEFT JOIN first f USING (contact_id) LEFT JOIN rev USING (contact_id) GROUP BY f.channel"""

# ------------------------------------------------------------------------------------------ quality

DATE_RANGES_SQL = """SELECT 'contacts' AS table_name, min(created_date) AS min_date, max(created_date) AS max_date FROM contacts
UNION ALL SELECT 'touchpoints', min(CAST(touchpoint_timestamp AS DATE)), max(CAST(touchpoint_timestamp AS DATE)) FROM touchpoints
UNION ALL SELECT 'opportunities', min(created_date), max(created_date) FROM opportunities"""

TABLE_FRESHNESS_SQL = """SELECT 'campaigns' AS table_name, count(*) AS rows, CAST(max(start_date) AS TIMESTAMP) AS latest FROM campaigns
UNION ALL SELECT 'accounts', count(*), CAST(max(account_created_date) AS TIMESTAMP) FROM accounts
UNION ALL SELECT 'contacts', count(*), CAST(max(created_date) AS TIMESTAMP) FROM contacts
UNION ALL SELECT 'opportunities', count(*), CAST(max(created_date) AS TIMESTAMP) FROM opportunities
UNION ALL SELECT 'touchpoints', count(*), max(touchpoint_timestamp) FROM touchpoints
UNION ALL SELECT 'deal_updates', count(*), max(updated_at) FROM deal_updates"""

LEAD_SOURCE_DISTRIBUTION_SQL = f"""WITH a AS (SELECT {_SOURCE} AS lead_source, count(*) AS leads FROM contacts GROUP BY 1)
SELECT lead_source, leads, round(100.0 * leads / sum(leads) OVER (), 1) AS pct FROM a"""

TOUCH_VOLUME_SQL = f"""WITH {TOUCHES},
c AS (SELECT strftime(ts, '%Y-%m') AS month, channel, count(*) AS touches FROM touches GROUP BY 1, 2),
b AS (SELECT min(month) AS lo, max(month) AS hi FROM c),
g AS (SELECT strftime(d, '%Y-%m') AS month, ch.channel
      FROM b, generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH) s(d),
           (VALUES {', '.join(f"('{c}')" for c in settings.CHANNELS)}) ch(channel))
SELECT g.month, g.channel, coalesce(c.touches, 0) AS touches FROM g LEFT JOIN c USING (month, channel)
UNION ALL SELECT month, channel, touches FROM c WHERE channel = 'Unknown'"""

NULL_PROFILE_SQL = "WITH n AS (SELECT count(*) AS n FROM contacts)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL) AS nulls,
       round(100.0 * count(*) FILTER (WHERE {f} IS NULL) / any_value(n.n), 2) AS null_pct,
       CASE WHEN round(100.0 * count(*) FILTER (WHERE {f} IS NULL) / any_value(n.n), 2) < 5 THEN 'OK'
            ELSE 'EXPECTED_SPARSE' END AS status FROM contacts, n"""
    for f in ("account_id", "email", "job_title", "lead_source", "lead_status", "created_date", "mql_date",
              "sql_date", "sal_date", "opportunity_date", "closed_date"))

UNATTRIBUTABLE_WINS_SQL = f"""WITH w AS (SELECT contact_id FROM contacts WHERE {WON}),
u AS (SELECT contact_id FROM w WHERE contact_id NOT IN (SELECT contact_id FROM touchpoints WHERE contact_id IS NOT NULL))
SELECT (SELECT count(*) FROM w) AS won_contacts, (SELECT count(*) FROM u) AS untouched,
       coalesce((SELECT sum(amount) FROM opportunities WHERE closed_won AND primary_contact_id IN (SELECT contact_id FROM u)), 0)
         AS untouched_revenue"""

# ------------------------------------------------------------------------------------------ prepare

DERIVE_LEAD_STATUS_SQL = """WITH w AS (SELECT DISTINCT primary_contact_id AS contact_id, true AS has_win FROM opportunities WHERE closed_won),
d AS (SELECT c.contact_id,
        CASE WHEN opportunity_date IS NOT NULL AND closed_date IS NOT NULL
               THEN CASE WHEN w.has_win THEN 'Closed_Won' ELSE 'Closed_Lost' END
             WHEN opportunity_date IS NOT NULL THEN 'Opportunity' WHEN sal_date IS NOT NULL THEN 'SAL'
             WHEN sql_date IS NOT NULL THEN 'SQL' WHEN mql_date IS NOT NULL THEN 'MQL' ELSE 'New_Lead' END AS derived_status,
        trim(lead_status) AS stored_status
      FROM contacts c LEFT JOIN w USING (contact_id))
SELECT contact_id, derived_status, stored_status,
       coalesce(lower(derived_status) = lower(stored_status)
                OR (lower(stored_status) = 'disqualified' AND derived_status = 'SQL')
                OR (lower(stored_status) = 'recycled' AND derived_status = 'MQL'), false) AS agrees
FROM d"""

DERIVE_OPPORTUNITIES_SQL = """SELECT o.opportunity_id, o.primary_contact_id, trim(o.stage) AS stage,
       coalesce(lower(trim(o.stage)) IN ('closed_won', 'closed_lost'), false) AS is_closed,
       coalesce(lower(trim(o.stage)) = 'closed_won', false) AS is_won,
       CAST(date_diff('day', o.created_date, o.close_date) AS INTEGER) AS days_to_close,
       (o.closed_won IS DISTINCT FROM coalesce(lower(trim(o.stage)) = 'closed_won', false))
         OR c.contact_id IS NULL OR c.opportunity_date IS NULL AS flag_mismatch
FROM opportunities o LEFT JOIN contacts c ON c.contact_id = o.primary_contact_id"""

ACCOUNT_REVENUE_TIER_SQL = """SELECT account_id, employee_count,
       CASE WHEN employee_count < 50 THEN 'Under_1M' WHEN employee_count < 500 THEN '1M_10M'
            WHEN employee_count < 5000 THEN '10M_100M' WHEN employee_count IS NOT NULL THEN '100M_Plus' END AS revenue_tier
FROM accounts"""

ENRICH_TOUCHES_SQL = f"""WITH {TOUCHES}
SELECT t.touchpoint_id, cp.campaign_name,
       CASE WHEN cp.campaign_id IS NOT NULL THEN cp.channel ELSE t.channel END AS channel,
       replace(lower(CASE WHEN cp.campaign_id IS NOT NULL THEN cp.channel ELSE t.channel END), '_', '-') AS utm_source,
       replace(lower(trim(t.touchpoint_type)), '_', '-') AS utm_medium, CAST(t.campaign_id AS VARCHAR) AS utm_campaign
FROM touches t LEFT JOIN campaigns cp ON cp.campaign_id = t.campaign_id"""

FLAG_TOUCHES_SQL = f"""WITH {TOUCHES},
j AS (SELECT t.touchpoint_id, t.contact_id, t.ts, CAST(t.ts AS DATE) AS day, c.mql_date, c.opportunity_date
      FROM touches t JOIN contacts c ON c.contact_id = t.contact_id),
r AS (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY ts, touchpoint_id) AS rn,
             row_number() OVER (PARTITION BY contact_id, day < mql_date ORDER BY ts DESC, touchpoint_id DESC) AS rm,
             row_number() OVER (PARTITION BY contact_id, day < opportunity_date ORDER BY ts DESC, touchpoint_id DESC) AS ro
      FROM j)
SELECT touchpoint_id, contact_id, rn = 1 AS is_first_touch,
       coalesce(day < mql_date AND rm = 1, false) AS is_last_touch_before_mql,
       coalesce(day < opportunity_date AND ro = 1, false) AS is_last_touch_before_opp
FROM r"""

ALL: dict[str, str] = {
    "won_journeys": WON_JOURNEYS_SQL,
    "first_touch": FIRST_TOUCH_SQL,
    "last_touch": LAST_TOUCH_SQL,
    "linear": LINEAR_SQL,
    "time_decay": TIME_DECAY_SQL,
    "time_decay_pre_conversion": TIME_DECAY_PRE_CONVERSION_SQL,
    "position_based": POSITION_BASED_SQL,
    "conversion_features": CONVERSION_FEATURES_SQL,
    "first_last_touch": FIRST_LAST_TOUCH_SQL,
    "rule_model_comparison": RULE_MODEL_COMPARISON_SQL,
    "channel_spend": CHANNEL_SPEND_SQL,
    "campaign_revenue": CAMPAIGN_REVENUE_SQL,
    "content_revenue": CONTENT_REVENUE_SQL,
    "monthly_channel_revenue": MONTHLY_CHANNEL_REVENUE_SQL,
    "top_campaigns_linear": TOP_CAMPAIGNS_LINEAR_SQL,
    "funnel_waterfall": FUNNEL_WATERFALL_SQL,
    "funnel_by_source": FUNNEL_BY_SOURCE_SQL,
    "conversion_by_source": CONVERSION_BY_SOURCE_SQL,
    "monthly_funnel": MONTHLY_FUNNEL_SQL,
    "lead_velocity_rate": LEAD_VELOCITY_RATE_SQL,
    "stage_history": STAGE_HISTORY_SQL,
    "stage_exits": STAGE_EXITS_SQL,
    "stage_duration_tiles": STAGE_DURATION_TILES_SQL,
    "stage_duration_histogram": STAGE_DURATION_HISTOGRAM_SQL,
    "stage_duration_percentiles": STAGE_DURATION_PERCENTILES_SQL,
    "stage_bottlenecks": STAGE_BOTTLENECKS_SQL,
    "stage_duration_box": STAGE_DURATION_BOX_SQL,
    "slowest_stages": SLOWEST_STAGES_SQL,
    "stage_transitions": STAGE_TRANSITIONS_SQL,
    "funnel_snapshot": FUNNEL_SNAPSHOT_SQL,
    "funnel_summary": FUNNEL_SUMMARY_SQL,
    "first_touch_channel": FIRST_TOUCH_CHANNEL_SQL,
    "deal_velocity": DEAL_VELOCITY_SQL,
    "time_to_revenue": TIME_TO_REVENUE_SQL,
    "time_to_revenue_by_channel": TIME_TO_REVENUE_BY_CHANNEL_SQL,
    "marketing_sourced_deals": MARKETING_SOURCED_DEALS_SQL,
    "acceleration_index": ACCELERATION_INDEX_SQL,
    "acquisition_cohorts": ACQUISITION_COHORTS_SQL,
    "cohort_conversion_curves": COHORT_CONVERSION_CURVES_SQL,
    "cohort_revenue": COHORT_REVENUE_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "cohort_months_to_stage": COHORT_MONTHS_TO_STAGE_SQL,
    "cohort_revenue_by_month": COHORT_REVENUE_BY_MONTH_SQL,
    "icp_tier_cohorts": ICP_TIER_COHORTS_SQL,
    "channel_cohorts": CHANNEL_COHORTS_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "quarterly_revenue": QUARTERLY_REVENUE_SQL,
    "top_industries": TOP_INDUSTRIES_SQL,
    "segment_performance": SEGMENT_PERFORMANCE_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "deal_forecast": DEAL_FORECAST_SQL,
    "mql_rolling_average": MQL_ROLLING_AVERAGE_SQL,
    "funnel_by_segment": FUNNEL_BY_SEGMENT_SQL,
    "daily_mqls": DAILY_MQLS_SQL,
    "recent_mqls": RECENT_MQLS_SQL,
    "weekly_funnel": WEEKLY_FUNNEL_SQL,
    "month_vs_prior": MONTH_VS_PRIOR_SQL,
    "recent_velocity": RECENT_VELOCITY_SQL,
    "first_touch_performance": FIRST_TOUCH_PERFORMANCE_SQL,
    "date_ranges": DATE_RANGES_SQL,
    "table_freshness": TABLE_FRESHNESS_SQL,
    "lead_source_distribution": LEAD_SOURCE_DISTRIBUTION_SQL,
    "touch_volume": TOUCH_VOLUME_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "unattributable_wins": UNATTRIBUTABLE_WINS_SQL,
    "derive_lead_status": DERIVE_LEAD_STATUS_SQL,
    "derive_opportunities": DERIVE_OPPORTUNITIES_SQL,
    "account_revenue_tier": ACCOUNT_REVENUE_TIER_SQL,
    "enrich_touches": ENRICH_TOUCHES_SQL,
    "flag_touches": FLAG_TOUCHES_SQL,
}

"""DuckDB reference SQL for the streaming queries with exact results, evaluated over the full input."""

from beatbook.sql_fragments import (
    CONFUSION_COUNTS,
    IS_VALID_PROBABILITY,
    NEW_REPORTS_CTE,
    RECORDS_CTE,
)

STREAM_CSV_INGEST = f"""
WITH {RECORDS_CTE}
SELECT file_name, count(*) AS records,
       count(occurred_at) FILTER (
           district IS NOT NULL AND primary_type IS NOT NULL AND domestic IS NOT NULL AND arrest IS NOT NULL
       ) AS complete_records,
       count(*) FILTER (arrest) AS arrests, min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM records GROUP BY file_name
"""

STREAM_ARREST_RATE_BY_TYPE = f"""
WITH {NEW_REPORTS_CTE}
SELECT primary_type, count(*) AS reports, count(*) FILTER (arrest) AS arrests,
       CASE WHEN reports >= 100 THEN avg(arrest::DOUBLE) END AS arrest_rate
FROM new_reports GROUP BY primary_type
"""

STREAM_LOCATION_HOTSPOTS = f"""
WITH {NEW_REPORTS_CTE},
counts AS (
    SELECT date_trunc('week', occurred_at)::DATE AS week_start, location_description AS where_at, count(*) AS reports
    FROM new_reports WHERE occurred_at IS NOT NULL AND location_description IS NOT NULL GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY reports DESC, where_at)::INT AS rank_no,
       where_at, reports
FROM counts QUALIFY rank_no <= 10
"""

STREAM_DAILY_DISTRICT_COUNTS = f"""
WITH {NEW_REPORTS_CTE},
timed AS (
    SELECT *, updated_at > occurred_at + INTERVAL 168 HOURS AS is_late FROM new_reports WHERE occurred_at IS NOT NULL
)
SELECT occurred_at::DATE AS event_day, district, count(*) FILTER (NOT is_late) AS reports,
       count(*) FILTER (NOT is_late AND arrest) AS arrests, count(*) FILTER (is_late) AS late_reports
FROM timed GROUP BY ALL
"""

STREAM_CURRENT_INCIDENTS = """
SELECT incident_id, message_id, updated_at, change_kind = 'withdraw' AS withdrawn, primary_type,
       location_description, district, arrest, count(*) OVER (PARTITION BY incident_id) AS n_messages
FROM (SELECT DISTINCT * FROM incident_feed)
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC, message_id DESC) = 1
"""

STREAM_BLOCK_BURSTS = f"""
WITH {NEW_REPORTS_CTE},
steps AS (
    SELECT *, occurred_at > lag(occurred_at) OVER (PARTITION BY block ORDER BY occurred_at) + INTERVAL 24 HOURS AS gap
    FROM new_reports WHERE block IS NOT NULL AND occurred_at IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY block ORDER BY occurred_at) AS burst_no FROM steps)
SELECT block, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS reports,
       count(*) FILTER (arrest) AS arrests
FROM numbered GROUP BY block, burst_no HAVING reports >= 3
"""

STREAM_ARREST_FOLLOWUPS = """
SELECT report.message_id, incident_id, report.primary_type, amendment.message_id AS followup_id,
       date_diff('microsecond', report.updated_at, amendment.updated_at) // 1000000 AS wait_seconds
FROM incident_feed report JOIN incident_feed amendment USING (incident_id)
WHERE report.change_kind = 'new' AND NOT report.arrest AND amendment.change_kind = 'amend' AND amendment.arrest
  AND amendment.updated_at BETWEEN report.updated_at AND report.updated_at + INTERVAL 720 HOURS
QUALIFY row_number() OVER (PARTITION BY report.message_id ORDER BY amendment.updated_at, amendment.message_id) = 1
"""

STREAM_MODEL_MONITOR = f"""
SELECT run_id, scored_at::DATE AS score_day, model_name, {CONFUSION_COUNTS}, count(*) - tn - fp - fn - tp AS n_skipped,
       (tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy, avg(score) FILTER ({IS_VALID_PROBABILITY}) AS mean_score
FROM model_scores LEFT JOIN model_runs USING (run_id) GROUP BY 1, 2, 3
"""

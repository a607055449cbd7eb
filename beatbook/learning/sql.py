"""DuckDB reference SQL for the deterministic data preparation and feature queries."""

from beatbook.sql_fragments import COMPLETE_CTE, DATED_CTE, NEW_REPORTS_CTE

DERIVE_MODEL_COLUMNS = f"""
WITH {DATED_CTE}
SELECT incident_id, date_text, hour(occurred_at)::INT AS hour, arrest::INT AS label, domestic::VARCHAR AS domestic_str
FROM dated
"""

DROP_INCOMPLETE_ROWS = f"WITH {COMPLETE_CTE} SELECT * FROM complete"

STABLE_SAMPLE_SPLIT = """
SELECT incident_id, date_text, primary_type, arrest, domestic, district,
       CASE WHEN ('0x' || md5('42:split:' || incident_id)[:8])::BIGINT / 2 ** 32 < 0.8
            THEN 'train' ELSE 'test' END AS split_name
FROM incidents WHERE ('0x' || md5('42:sample:' || incident_id)[:8])::BIGINT / 2 ** 32 < 0.05
"""

_CATEGORY_INDEX_CTES = f"""{COMPLETE_CTE},
categories AS (
    SELECT unnest(['primary_type', 'domestic_str']) AS feature, unnest([primary_type, domestic::VARCHAR]) AS category
    FROM complete
),
codes AS (
    SELECT feature, category,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)::INT - 1 AS code,
           count(*) AS n_rows
    FROM categories GROUP BY feature, category
),
type_codes AS (SELECT category AS primary_type, code AS crime_code FROM codes WHERE feature = 'primary_type'),
domestic_codes AS (SELECT category = 'true' AS domestic, code AS dom_code FROM codes WHERE feature = 'domestic_str')"""

CATEGORY_INDEX = f"WITH {_CATEGORY_INDEX_CTES} SELECT * FROM codes"

ASSEMBLE_FEATURES = f"""
WITH {_CATEGORY_INDEX_CTES}
SELECT incident_id, primary_type, domestic::VARCHAR AS domestic_str, crime_code::DOUBLE AS crime_code,
       hour::DOUBLE AS hour, dom_code::DOUBLE AS dom_code, district::DOUBLE AS district, arrest::INT AS label
FROM complete JOIN type_codes USING (primary_type) JOIN domestic_codes USING (domestic)
"""

ENCODE_NEW_INCIDENTS = f"""
WITH {_CATEGORY_INDEX_CTES}, {NEW_REPORTS_CTE},
judged AS (
    SELECT *,
           CASE WHEN primary_type IS NULL OR domestic IS NULL OR district IS NULL OR occurred_at IS NULL
                THEN 'incomplete'
                WHEN crime_code IS NULL OR dom_code IS NULL THEN 'unseen' ELSE 'ok' END AS status
    FROM new_reports LEFT JOIN type_codes USING (primary_type) LEFT JOIN domestic_codes USING (domestic)
)
SELECT message_id, incident_id, status, crime_code, hour(occurred_at)::INT AS hour, dom_code, district
FROM judged WHERE status = 'ok'
UNION ALL
SELECT message_id, incident_id, status, NULL, NULL, NULL, NULL FROM judged WHERE status <> 'ok'
"""

FEATURE_INFORMATION_GAIN = f"""
WITH {COMPLETE_CTE},
features AS (
    SELECT arrest, unnest(['primary_type', 'hour', 'domestic', 'district']) AS feature,
           unnest([primary_type, hour::VARCHAR, domestic::VARCHAR, district::VARCHAR]) AS category
    FROM complete
),
categories AS (SELECT feature, category, count(*) AS n_rows, entropy(arrest) AS bits FROM features GROUP BY ALL),
entropies AS (
    SELECT feature, count(*) AS n_values, (SELECT entropy(arrest) FROM complete) AS label_entropy,
           sum(n_rows * bits) / sum(n_rows) AS remaining_entropy
    FROM categories GROUP BY feature
)
SELECT *, CASE WHEN label_entropy - remaining_entropy < 1e-9 THEN 0 ELSE label_entropy - remaining_entropy END AS gain
FROM entropies
"""

FEATURE_DRIFT = f"""
WITH {DATED_CTE}, {NEW_REPORTS_CTE},
sides AS (SELECT *, false AS is_new FROM dated UNION ALL BY NAME SELECT *, true AS is_new FROM new_reports),
features AS (
    SELECT is_new, unnest(['primary_type', 'hour', 'domestic', 'district']) AS feature,
           unnest([primary_type, hour(occurred_at)::VARCHAR, domestic::VARCHAR, district::VARCHAR]) AS category
    FROM sides
),
categories AS (
    SELECT feature, category, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM features GROUP BY ALL
),
totals AS (
    SELECT unnest(['primary_type', 'hour', 'domestic', 'district']) AS feature,
           (SELECT count(*) FROM dated) AS n_old, (SELECT count(*) FROM new_reports) AS n_new
)
SELECT feature, n_old, n_new, sum(abs(old_rows / nullif(n_old, 0) - new_rows / nullif(n_new, 0))) / 2 AS distance,
       count(*) FILTER (old_rows = 0) AS unseen_values,
       coalesce(sum(new_rows) FILTER (old_rows = 0), 0)::BIGINT AS unseen_rows
FROM totals LEFT JOIN categories USING (feature) GROUP BY feature, n_old, n_new
"""

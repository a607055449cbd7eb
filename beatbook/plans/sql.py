"""DuckDB reference queries for the batch jobs that have exact expected results."""

from beatbook.sql_fragments import (
    LAST_VERSIONS_CTE,
    RECORD_LINES_CTE,
    RECORDS_CTE,
    parse_boolean_sql,
    parse_timestamp_sql,
    parse_integer_sql,
)

INGEST_INCIDENT_CSV = f"""
WITH {RECORDS_CTE}
SELECT * EXCLUDE (file_name, occurred_at), hour(occurred_at)::INT AS hour, arrest::INT AS label,
       domestic::VARCHAR AS domestic_str
FROM records
"""

VALIDATE_CSV_LINES = f"""
WITH {RECORD_LINES_CTE},
checked AS (
    SELECT *,
           CASE WHEN cells[1] IS NOT NULL AND {parse_integer_sql("cells[1]", "BIGINT")} IS NULL THEN 'ID'
                WHEN cells[8] IS NOT NULL AND {parse_boolean_sql("cells[8]")} IS NULL THEN 'Arrest'
                WHEN cells[9] IS NOT NULL AND {parse_boolean_sql("cells[9]")} IS NULL THEN 'Domestic'
                WHEN cells[10] IS NOT NULL AND {parse_integer_sql("cells[10]", "INT")} IS NULL THEN 'District'
                WHEN cells[11] IS NOT NULL AND {parse_integer_sql("cells[11]", "INT")} IS NULL THEN 'X Coordinate'
                WHEN cells[12] IS NOT NULL AND {parse_integer_sql("cells[12]", "INT")} IS NULL THEN 'Y Coordinate'
                WHEN cells[13] IS NOT NULL AND {parse_integer_sql("cells[13]", "INT")} IS NULL THEN 'Year'
           END AS bad_value,
           CASE WHEN cells[3] IS NOT NULL AND {parse_timestamp_sql("cells[3]")} IS NULL THEN 'Date'
                WHEN cells[14] IS NOT NULL AND {parse_timestamp_sql("cells[14]")} IS NULL THEN 'Updated On'
           END AS bad_date
    FROM record_lines
)
SELECT line_id, file_name,
       CASE WHEN NOT well_quoted THEN 'quoting' WHEN len(cells) <> 14 THEN 'cell_count'
            WHEN bad_value IS NOT NULL THEN 'bad_value' WHEN bad_date IS NOT NULL THEN 'bad_date' END AS reason,
       CASE reason WHEN 'bad_value' THEN bad_value WHEN 'bad_date' THEN bad_date END AS bad_column, line_text
FROM checked WHERE reason IS NOT NULL
"""

EXPORT_INCIDENT_FILES = """
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, incident_year, count(*) AS n_rows,
       count(DISTINCT whole_row) AS distinct_rows, count(*) FILTER (arrest) AS arrests,
       count(*) FILTER (location_description IS NULL) AS null_locations,
       count(*) FILTER (location_description = '') AS empty_locations,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM incidents whole_row GROUP BY incident_year
"""

INCIDENT_ANALYTICS_REPORT = f"""
WITH {RECORDS_CTE}
SELECT 'type' AS section, row_number() OVER (ORDER BY count(*) DESC, primary_type NULLS FIRST)::INT AS rank_no,
       primary_type AS item, count(*) AS reports, NULL::DOUBLE AS arrest_rate
FROM records GROUP BY primary_type QUALIFY rank_no <= 10
UNION ALL
SELECT 'location', row_number() OVER (ORDER BY count(*) DESC, location_description)::INT AS rank_no,
       location_description, count(*), NULL
FROM records WHERE location_description IS NOT NULL GROUP BY location_description QUALIFY rank_no <= 10
UNION ALL
SELECT 'year', row_number() OVER (ORDER BY incident_year NULLS FIRST)::INT, incident_year::VARCHAR, count(*), NULL
FROM records GROUP BY incident_year
UNION ALL
SELECT 'overall', 1, NULL, count(*), count(*) FILTER (arrest) / nullif(count(*), 0) FROM records
UNION ALL
SELECT 'type_rate',
       row_number() OVER (ORDER BY avg(arrest::DOUBLE) DESC NULLS LAST, primary_type NULLS FIRST)::INT AS rank_no,
       primary_type, count(*), avg(arrest::DOUBLE)
FROM records GROUP BY primary_type HAVING count(*) >= 100 QUALIFY rank_no <= 15
"""

MERGE_FEED_INTO_INCIDENTS = """
WITH versions AS (FROM incidents UNION ALL BY NAME FROM incident_feed)
SELECT * EXCLUDE (message_id, change_kind) FROM versions
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC, message_id DESC NULLS LAST) = 1
    AND change_kind IS DISTINCT FROM 'withdraw'
"""

REFRESH_SUMMARY_FROM_FEED = f"""
WITH {LAST_VERSIONS_CTE},
merged AS ({MERGE_FEED_INTO_INCIDENTS}),
moments AS (SELECT *, false AS is_after FROM last_versions UNION ALL SELECT *, true FROM merged)
SELECT primary_type, incident_year,
       count(*) FILTER (NOT is_after) AS reports_before, count(*) FILTER (NOT is_after AND arrest) AS arrests_before,
       count(*) FILTER (is_after) AS reports_after, count(*) FILTER (is_after AND arrest) AS arrests_after
FROM moments GROUP BY ALL
"""

"""DuckDB SQL reference queries that define the expected results of the data quality checks."""

from beatbook.sources.schemas import EXPORT_HEADER, INCIDENT_TYPES
from beatbook.sql_fragments import (
    DATED_CTE,
    LAST_VERSIONS_CTE,
    RECORD_LINES_CTE,
    parse_boolean_sql,
    parse_integer_sql,
)

COLUMN_PROFILE = "UNION ALL".join(f"""
SELECT {column_no} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
       count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
       CASE WHEN data_type = 'string' THEN count(*) FILTER ({name}::VARCHAR = '') END AS n_empty,
       CASE WHEN data_type = 'string' THEN max(length({name}::VARCHAR))::INT END AS max_length
FROM incidents
""" for column_no, (name, data_type) in enumerate(INCIDENT_TYPES.items(), 1))

CLEANING_LOSS_REPORT = f"""
WITH {DATED_CTE}
SELECT district IS NULL AS no_district, primary_type IS NULL AS no_type, occurred_at IS NULL AS no_hour,
       domestic IS NULL AS no_domestic, arrest IS NULL AS no_label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS row_share, avg(arrest::DOUBLE) AS arrest_rate
FROM dated GROUP BY 1, 2, 3, 4, 5
"""

YEAR_DATE_CONSISTENCY = f"""
WITH {DATED_CTE}
SELECT incident_year, count(*) AS n_rows, count(*) - count(occurred_at) AS n_undated,
       count(*) FILTER (year(occurred_at) = incident_year) AS n_agree, count(occurred_at) - n_agree AS n_differ,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM dated GROUP BY incident_year
"""

REPORTING_GAPS = f"""
WITH {DATED_CTE},
days AS (SELECT DISTINCT occurred_at::DATE AS day FROM dated WHERE occurred_at IS NOT NULL)
SELECT this.day + 1 AS first_day, next.day - 1 AS last_day, (next.day - this.day - 1)::INT AS n_days
FROM days this ASOF JOIN days next ON this.day < next.day WHERE n_days >= 7
"""

REPEATED_ROW_SURPLUS = f"""
WITH {LAST_VERSIONS_CTE},
items AS (
    SELECT is_current, unnest(['type', 'location', 'year', 'arrest']) AS analysis,
           unnest([primary_type, location_description, incident_year::VARCHAR, arrest::VARCHAR]) AS item
    FROM (SELECT *, false AS is_current FROM incidents UNION ALL SELECT *, true FROM last_versions)
)
SELECT analysis, item, count(*) FILTER (NOT is_current) AS n_rows, count(*) FILTER (is_current) AS n_incidents,
       1 - n_incidents / n_rows AS surplus_share
FROM items WHERE analysis <> 'location' OR item IS NOT NULL GROUP BY analysis, item
"""

INFER_CSV_SCHEMA = rf"""
WITH {RECORD_LINES_CTE},
header AS (SELECT unnest(range(1, 15))::INT AS column_no, unnest({list(EXPORT_HEADER)}) AS column_name),
each_cell AS (
    SELECT unnest(range(1, 15)) AS column_no, unnest(cells) AS cell
    FROM record_lines WHERE well_quoted AND len(cells) = 14
),
classes AS (
    SELECT column_no,
           CASE WHEN cell IS NULL THEN 'empty'
                WHEN {parse_boolean_sql("cell")} IS NOT NULL THEN 'boolean'
                WHEN {parse_integer_sql("cell", "INT")} IS NOT NULL THEN 'int'
                WHEN {parse_integer_sql("cell", "BIGINT")} IS NOT NULL THEN 'bigint'
                WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'decimal'
                ELSE 'text' END AS class
    FROM each_cell
)
SELECT header.column_no, column_name,
       CASE WHEN bool_and(class = 'empty') THEN 'string'
            WHEN bool_and(class IN ('empty', 'boolean')) THEN 'boolean'
            WHEN bool_and(class IN ('empty', 'int')) THEN 'int'
            WHEN bool_and(class IN ('empty', 'int', 'bigint')) THEN 'bigint'
            WHEN bool_and(class IN ('empty', 'int', 'bigint', 'decimal')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (class = 'empty') AS n_empty, count(*) FILTER (class = 'boolean') AS n_boolean,
       count(*) FILTER (class IN ('int', 'bigint')) AS n_integer, count(*) FILTER (class = 'decimal') AS n_decimal,
       count(*) FILTER (class = 'text') AS n_text
FROM header LEFT JOIN classes USING (column_no) GROUP BY 1, 2
"""

_BOTH_SYSTEMS = """both_systems AS (
    SELECT incident_id, primary_type, location_description, arrest, incident_year, true AS is_legacy
    FROM legacy_incidents
    UNION ALL
    SELECT incident_id, primary_type, location_description, arrest, incident_year, false FROM incidents
)"""

RECONCILE_LEGACY_COUNTS = f"""
WITH {_BOTH_SYSTEMS},
items AS (
    SELECT 'type' AS analysis, primary_type AS item, is_legacy FROM both_systems
    UNION ALL SELECT 'location', location_description, is_legacy FROM both_systems
              WHERE location_description IS NOT NULL
    UNION ALL SELECT 'year', incident_year::VARCHAR, is_legacy FROM both_systems
    UNION ALL SELECT 'arrest', arrest::VARCHAR, is_legacy FROM both_systems
)
SELECT analysis, item, count(*) FILTER (is_legacy) AS legacy_count, count(*) FILTER (NOT is_legacy) AS current_count,
       current_count - legacy_count AS difference, difference = 0 AS is_match
FROM items GROUP BY analysis, item
"""


def _sets_differ_sql(column: str) -> str:
    legacy_values, current_values = (
        f"list_sort(list(DISTINCT [{column}]) FILTER ({negation}is_legacy))"
        for negation in ("", "NOT ")
    )
    return f"CASE WHEN status = 'changed' THEN {legacy_values} IS DISTINCT FROM {current_values} END"


RECONCILE_LEGACY_RECORDS = f"""
WITH {_BOTH_SYSTEMS}
SELECT incident_id,
       CASE WHEN bool_and(is_legacy) THEN 'only_legacy' WHEN bool_or(is_legacy) THEN 'changed'
            ELSE 'only_current' END AS status,
       count(*) FILTER (is_legacy) AS legacy_rows, count(*) FILTER (NOT is_legacy) AS current_rows,
       {_sets_differ_sql("primary_type")} AS type_differs, {_sets_differ_sql("location_description")} AS location_differs,
       {_sets_differ_sql("arrest")} AS arrest_differs, {_sets_differ_sql("incident_year")} AS year_differs
FROM both_systems GROUP BY incident_id
HAVING legacy_rows <> current_rows OR type_differs OR location_differs OR arrest_differs OR year_differs
"""

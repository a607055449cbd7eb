"""Shared fragments of the DuckDB reference SQL, which defines expected results independently of the Spark code.

Each package keeps its reference statements in ``sql.py``, named after the query in uppercase. They read the stored
tables as views and favour readability over performance. The tests compare every query with its reference statement.
"""

from string import Template

_PARSE_TIMESTAMP_TEMPLATE = Template(r"""
    CASE WHEN regexp_full_match($text, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
              AND substr($text, 7, 4) <> '0000'
         THEN try_strptime(upper($text), '%m/%d/%Y %I:%M:%S %p') END""")


def parse_timestamp_sql(expr: str = "date_text") -> str:
    """Return SQL that parses a date string as a timestamp, yielding null if it is invalid."""
    return _PARSE_TIMESTAMP_TEMPLATE.substitute(text=expr)


def parse_integer_sql(expr: str, data_type: str) -> str:
    """Return SQL that parses a CSV field as an integer, yielding null if it is invalid or overflows ``data_type``."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def parse_boolean_sql(expr: str) -> str:
    """Return SQL that parses a CSV field as a boolean, yielding null if it is invalid."""
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


DATED_CTE = (
    f"dated AS (SELECT *, {parse_timestamp_sql()} AS occurred_at FROM incidents)"
)

COMPLETE_CTE = f"""{DATED_CTE},
complete AS (
    SELECT * EXCLUDE (occurred_at), hour(occurred_at)::INT AS hour
    FROM dated
    WHERE occurred_at IS NOT NULL AND primary_type IS NOT NULL AND district IS NOT NULL
      AND domestic IS NOT NULL AND arrest IS NOT NULL
)"""

LAST_VERSIONS_CTE = """last_versions AS (
    SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC) = 1
)"""

NEW_REPORTS_CTE = f"""new_reports AS (
    SELECT DISTINCT *, {parse_timestamp_sql()} AS occurred_at FROM incident_feed WHERE change_kind = 'new'
)"""

# Parquet statistics exclude NaN, so DuckDB may skip a range check that NaN would have failed.
IS_VALID_PROBABILITY = "score BETWEEN 0 AND 1 AND NOT isnan(score)"

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp"""

RECORD_LINES_CTE = """split_lines AS (
    SELECT *,
           regexp_full_match(line_text, '([^",]*|"([^"]|"")*")(,([^",]*|"([^"]|"")*"))*') AS well_quoted,
           [
               nullif(CASE WHEN starts_with(cell, '"')
                           THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE cell END, '')
               FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
           ] AS cells
    FROM incident_csv
),
record_lines AS (
    SELECT * FROM split_lines WHERE NOT regexp_full_match(line_text, ' *') AND cells[1] IS DISTINCT FROM 'ID'
)"""

RECORDS_CTE = f"""{RECORD_LINES_CTE},
records AS (
    SELECT file_name, {parse_integer_sql("cells[1]", "BIGINT")} AS incident_id, cells[2] AS case_number,
           cells[3] AS date_text, cells[4] AS block, cells[5] AS primary_type, cells[6] AS description,
           cells[7] AS location_description, {parse_boolean_sql("cells[8]")} AS arrest, {parse_boolean_sql("cells[9]")} AS domestic,
           {parse_integer_sql("cells[10]", "INT")} AS district, {parse_integer_sql("cells[11]", "INT")} AS x_coord,
           {parse_integer_sql("cells[12]", "INT")} AS y_coord, {parse_integer_sql("cells[13]", "INT")} AS incident_year,
           {parse_timestamp_sql("cells[14]")} AS updated_at, {parse_timestamp_sql("cells[3]")} AS occurred_at
    FROM record_lines
)"""

"""DuckDB reference SQL defining the expected results of the exact descriptive queries."""

from beatbook.sql_fragments import DATED_CTE, LAST_VERSIONS_CTE, parse_timestamp_sql

TYPE_FREQUENCY = """
SELECT row_number() OVER (ORDER BY count(*) DESC, primary_type NULLS FIRST)::INT AS rank_no,
       primary_type, count(*) AS tally
FROM incidents GROUP BY primary_type QUALIFY rank_no <= 10
"""

LOCATION_HOTSPOTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, location_description)::INT AS rank_no,
       location_description AS where_at, count(*) AS reports
FROM incidents WHERE location_description IS NOT NULL GROUP BY location_description QUALIFY rank_no <= 10
"""

YEARLY_TREND = """
SELECT incident_year, count(*) AS incidents, row_number() OVER (ORDER BY incident_year NULLS FIRST)::INT AS rank_no
FROM incidents GROUP BY incident_year
"""

YEARLY_CHART_SERIES = """
SELECT incident_year, count(*) AS incidents FROM incidents WHERE incident_year IS NOT NULL GROUP BY ALL ORDER BY 1
"""

OVERALL_ARREST_RATE = """
WITH counts AS (
    SELECT count(*) AS n_all, count(*) FILTER (arrest) AS n_arrests, count(*) FILTER (arrest IS NULL) AS n_unknown
    FROM incidents
),
percent AS (SELECT *, round_even(n_arrests * 10000 / nullif(n_all, 0), 0)::BIGINT AS hundredths FROM counts)
SELECT n_all, n_arrests, n_unknown, n_arrests / nullif(n_all, 0) AS arrest_rate,
       n_arrests / nullif(n_all - n_unknown, 0) AS known_rate,
       format('{:,} / {:,} = {}.{:02d}%', n_arrests, n_all, hundredths // 100, hundredths % 100) AS summary
FROM percent
"""

ARREST_RATE_BY_TYPE = """
WITH rates AS (
    SELECT primary_type, count(*) AS reports, avg(arrest::DOUBLE) AS arrest_rate
    FROM incidents GROUP BY ALL HAVING reports >= 100
)
SELECT row_number() OVER (ORDER BY arrest_rate DESC NULLS LAST, primary_type NULLS FIRST)::INT AS rank_no, *
FROM rates QUALIFY rank_no <= 15
"""

INCIDENT_CUBE = """
SELECT grouping(primary_type) = 0 AS by_type, grouping(district) = 0 AS by_district,
       grouping(incident_year) = 0 AS by_year, primary_type, district, incident_year,
       count(*) AS reports, count(*) FILTER (arrest) AS arrests, avg(arrest::DOUBLE) AS arrest_rate
FROM incidents GROUP BY CUBE (primary_type, district, incident_year) HAVING reports > 0
"""

TYPE_RANK_BY_YEAR = """
WITH ranked AS (
    SELECT incident_year, primary_type, count(*) AS reports,
           count(*) / sum(count(*)) OVER (PARTITION BY incident_year) AS year_share,
           avg(arrest::DOUBLE) AS arrest_rate,
           rank() OVER (PARTITION BY incident_year ORDER BY count(*) DESC)::INT AS rank_no
    FROM incidents WHERE incident_year IS NOT NULL AND primary_type IS NOT NULL GROUP BY 1, 2
)
SELECT this.*, prior.rank_no AS previous_rank
FROM ranked this
LEFT JOIN ranked prior ON prior.primary_type = this.primary_type
                      AND prior.incident_year = this.incident_year::BIGINT - 1
"""

DOMESTIC_ARREST_GAP = """
SELECT primary_type, count(*) FILTER (domestic) AS n_domestic, count(*) FILTER (NOT domestic) AS n_other,
       avg(arrest::DOUBLE) FILTER (domestic) AS domestic_rate,
       avg(arrest::DOUBLE) FILTER (NOT domestic) AS other_rate,
       domestic_rate / nullif(other_rate, 0) AS rate_ratio
FROM incidents WHERE domestic IS NOT NULL AND arrest IS NOT NULL GROUP BY primary_type HAVING count(*) >= 100
"""

ARREST_RATE_REGIMES = """
WITH types AS (
    SELECT primary_type, count(*) AS reports, count(arrest) AS outcomes, count(*) FILTER (arrest) AS arrests,
           arrests / outcomes AS arrest_rate
    FROM incidents GROUP BY primary_type HAVING reports >= 100 AND outcomes > 0
),
sides AS (
    SELECT cut, arrest_rate > cut AS is_high, sum(outcomes) AS n, sum(arrests) / sum(outcomes) AS rate
    FROM (SELECT *, unnest((SELECT list(DISTINCT arrest_rate) FROM types)) AS cut FROM types) GROUP BY 1, 2
),
best AS (
    SELECT cut FROM (FROM sides WHERE NOT is_high) low JOIN (FROM sides WHERE is_high) high USING (cut)
    ORDER BY (high.rate - low.rate) ** 2 * low.n * high.n DESC, cut DESC LIMIT 1
),
regimes AS (
    SELECT *, CASE arrest_rate > (FROM best) WHEN true THEN 'high' WHEN false THEN 'low' END AS regime FROM types
)
SELECT primary_type, reports, arrest_rate, regime, sum(arrests) OVER same / sum(outcomes) OVER same AS regime_rate
FROM regimes WINDOW same AS (PARTITION BY regime)
"""

ARREST_RATE_SHIFT = """
WITH known AS (FROM incidents WHERE incident_year IS NOT NULL AND arrest IS NOT NULL),
years AS (SELECT incident_year, count(*) AS reports, avg(arrest::DOUBLE) AS arrest_rate FROM known GROUP BY 1),
types AS (
    SELECT incident_year::BIGINT AS year, primary_type, avg(arrest::DOUBLE) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY incident_year) AS share
    FROM known GROUP BY incident_year, primary_type
),
steps AS (
    SELECT coalesce(this.year, prior.year + 1) AS year, coalesce(this.share, 0) AS s1, coalesce(prior.share, 0) AS s0,
           coalesce(this.rate, prior.rate) AS r1, coalesce(prior.rate, this.rate) AS r0
    FROM types this
    FULL JOIN types prior ON prior.primary_type IS NOT DISTINCT FROM this.primary_type AND prior.year = this.year - 1
),
effects AS (
    SELECT year, sum(s1 * r1 - s0 * r0) AS change, sum((r1 - r0) * (s1 + s0) / 2) AS rate_effect,
           sum((s1 - s0) * (r1 + r0) / 2) AS mix_effect
    FROM steps GROUP BY year HAVING sum(s0) > 0
)
SELECT years.*, change, rate_effect, mix_effect FROM years LEFT JOIN effects ON year = incident_year
"""

DISTRICT_YEARLY_SERIES = """
WITH counts AS (
    SELECT district, incident_year, count(*) AS incidents
    FROM incidents WHERE district IS NOT NULL AND incident_year IS NOT NULL GROUP BY ALL
)
SELECT this.*, coalesce(prior.incidents, 0) AS previous, this.incidents / prior.incidents - 1 AS growth,
       sum(this.incidents) OVER (PARTITION BY this.district ORDER BY this.incident_year)::BIGINT AS running_total
FROM counts this
LEFT JOIN counts prior ON prior.district = this.district AND prior.incident_year = this.incident_year::BIGINT - 1
"""

DISTRICT_SCORECARD = f"""
WITH {DATED_CTE},
districts AS (
    SELECT district, count(*) AS reports, count(*) / sum(count(*)) OVER () AS city_share,
           avg(arrest::DOUBLE) AS arrest_rate, avg(domestic::DOUBLE) AS domestic_rate
    FROM incidents GROUP BY district
)
SELECT *,
       (SELECT primary_type FROM dated
        WHERE district IS NOT DISTINCT FROM d.district AND primary_type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_type,
       (SELECT location_description FROM dated
        WHERE district IS NOT DISTINCT FROM d.district AND location_description IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_location,
       (SELECT hour(occurred_at)::INT FROM dated
        WHERE district IS NOT DISTINCT FROM d.district AND occurred_at IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS peak_hour
FROM districts d
"""

DISTRICT_MIX_ADJUSTED_RATE = """
WITH used AS (
    SELECT *, avg(arrest::DOUBLE) OVER (PARTITION BY primary_type) AS type_rate,
           avg(arrest::DOUBLE) OVER () AS city_rate
    FROM incidents WHERE district IS NOT NULL AND primary_type IS NOT NULL AND arrest IS NOT NULL
)
SELECT district, count(*) AS reports, count(*) FILTER (arrest) AS arrests, sum(type_rate) AS expected_arrests,
       arrests / nullif(expected_arrests, 0) AS arrest_ratio, arrest_ratio * max(city_rate) AS adjusted_rate
FROM used GROUP BY district HAVING reports >= 100
"""

TOP_BLOCKS_PER_DISTRICT = """
SELECT district, row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, block)::INT AS rank_no, block,
       count(*) AS reports, count(*) FILTER (arrest) AS arrests,
       count(*) / sum(count(*)) OVER (PARTITION BY district) AS district_share
FROM incidents WHERE district IS NOT NULL AND block IS NOT NULL GROUP BY district, block QUALIFY rank_no <= 10
"""

HOUR_WEEKDAY_PROFILE = f"""
WITH {DATED_CTE},
week AS (SELECT (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS hour FROM range(168) slots(slot))
SELECT day_of_week, hour, count(occurred_at) AS reports, count(*) FILTER (arrest) AS arrests,
       count(*) FILTER (domestic) AS domestic_reports, avg(arrest::DOUBLE) AS arrest_rate
FROM week LEFT JOIN dated ON isodow(occurred_at) = day_of_week AND hour(occurred_at) = hour GROUP BY ALL
"""

ROLLING_DISTRICT_COUNTS = f"""
WITH {DATED_CTE},
used AS (
    SELECT district, occurred_at::DATE AS event_day, arrest
    FROM dated WHERE district IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT DISTINCT district, event_day, count(*) OVER (PARTITION BY district, event_day) AS reports,
       count(*) OVER one_week AS reports_7d, count(*) OVER four_weeks AS reports_28d,
       avg(arrest::DOUBLE) OVER four_weeks AS arrest_rate_28d
FROM used
WINDOW one_week AS (PARTITION BY district ORDER BY event_day RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY district ORDER BY event_day RANGE INTERVAL 27 DAYS PRECEDING)
"""

REPEAT_INCIDENTS_ON_BLOCK = f"""
WITH {LAST_VERSIONS_CTE},
kept AS (SELECT *, {parse_timestamp_sql()} AS occurred_at FROM last_versions WHERE block IS NOT NULL AND occurred_at IS NOT NULL)
SELECT incident_id, block, occurred_at,
       count(*) OVER (PARTITION BY block ORDER BY occurred_at
                      RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS prior_7d,
       count(primary_type) OVER (
           PARTITION BY block, primary_type ORDER BY occurred_at
           RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS prior_7d_same_type,
       date_diff('second', max(occurred_at) OVER (
           PARTITION BY block ORDER BY occurred_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING), occurred_at) AS seconds_since
FROM kept
"""

HOTSPOT_AREAS = """
WITH RECURSIVE cells AS (
    SELECT floor(x_coord / 200)::INT AS cell_x, floor(y_coord / 200)::INT AS cell_y, count(*) AS reports
    FROM incidents WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL GROUP BY ALL
),
busy AS (SELECT * FROM cells WHERE reports > (SELECT avg(reports) FROM cells)),
touching AS (
    SELECT a.cell_x, a.cell_y, b.cell_x AS next_x, b.cell_y AS next_y
    FROM busy a JOIN busy b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
),
reached AS (
    SELECT cell_x, cell_y, cell_x AS from_x, cell_y AS from_y FROM busy
    UNION
    SELECT next_x, next_y, from_x, from_y FROM reached JOIN touching USING (cell_x, cell_y)
    WHERE (from_x, from_y) < (next_x, next_y)
),
corners AS (SELECT cell_x, cell_y, min([from_x, from_y]) AS corner FROM reached GROUP BY ALL)
SELECT busy.*, corner[1] AS area_x, corner[2] AS area_y, count(*) OVER (PARTITION BY corner) AS area_cells,
       sum(reports) OVER (PARTITION BY corner)::BIGINT AS area_reports
FROM busy JOIN corners USING (cell_x, cell_y)
"""

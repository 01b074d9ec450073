"""DuckDB reference SQL for the contents of the exports."""

from dockcast.plans.readings_sql import READINGS_CTE

_FORECAST_LINES_CTE = """
tested AS (SELECT * FROM readings WHERE date BETWEEN DATE '2014-09-01' AND DATE '2015-08-31'),
forecast_lines AS (
    SELECT *, row_number() OVER (ORDER BY station_id, ts) - 1 AS line_no
    FROM tested WHERE predict = 1
),
template_lines AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS line_no FROM forecast_template)
"""

SORTED_PANEL_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, ts, bikes_available, predict,
       row_number() OVER (ORDER BY ts, station_id) - 1 AS time_position,
       row_number() OVER (ORDER BY station_id, ts) - 1 AS station_position
FROM readings WHERE date < DATE '2015-09-01'
"""

TEMPLATE_ALIGNMENT_SQL = f"""
WITH {READINGS_CTE}, {_FORECAST_LINES_CTE}
SELECT line_no, id, station_id, ts, datediff('month', DATE '2014-09-01', date)::INT AS fold,
       id IS NOT NULL AND ts IS NOT NULL AS matched
FROM template_lines FULL JOIN forecast_lines USING (line_no)
"""

OPENING_FORECAST_FILE_SQL = f"""
WITH {READINGS_CTE}, {_FORECAST_LINES_CTE},
monthly AS (
    SELECT sqrt(avg((opening - bikes_available) ** 2)) AS rmse
    FROM tested WHERE labelled GROUP BY year, month
)
SELECT id, opening AS forecast, (
    SELECT 'opening_lr0_1seed_' || floor(coalesce(avg(rmse), 0) * 10000 + 0.5)::BIGINT || '.csv'
    FROM monthly
) AS file_name
FROM template_lines JOIN forecast_lines USING (line_no)
WHERE (SELECT count(*) FROM template_lines) = (SELECT count(*) FROM forecast_lines)
"""

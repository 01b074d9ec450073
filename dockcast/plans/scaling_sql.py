"""DuckDB reference SQL for the training period's feature statistics, computed from hourly rows."""

from dockcast.plans.panel_sql import DAILY_WEATHER_CTE
from dockcast.plans.readings_sql import READINGS_CTE
from dockcast.plans.scaling import BINNED_COLUMNS, CANDIDATE_COLUMNS, SCALED_COLUMNS
from dockcast.plans.stations_sql import STATIONS_CTE

_PERIOD_ROWS_CTE = f"""
{READINGS_CTE}, {STATIONS_CTE}, {DAILY_WEATHER_CTE},
section AS (
    SELECT *, date - installation_date AS from_installation_date,
           opening / nullif(dock_count, 0) AS ratio_at0,
           max_temperature - min_temperature AS temperature_difference
    FROM readings JOIN register USING (station_id) LEFT JOIN daily_weather USING (date)
    WHERE date BETWEEN DATE '2014-08-01' AND DATE '2015-06-30' AND date >= installation_date
)
"""

_MISSING_VALUES_TEMPLATE = """
SELECT '{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS n_missing,
       n_missing = 0 AS kept
FROM section
"""

_Z_SCORE_TEMPLATE = """
CASE WHEN min({0}) OVER () = max({0}) OVER () THEN {0} * 0
     ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END::DOUBLE AS z_{0}
"""

_FEATURE_VALUES_TEMPLATE = (
    "SELECT '{0}' AS feature, {0}::DOUBLE AS edge FROM section WHERE {0} IS NOT NULL"
)

COMPLETE_COLUMNS_SQL = f"""
WITH {_PERIOD_ROWS_CTE} {" UNION ALL ".join(map(_MISSING_VALUES_TEMPLATE.format, CANDIDATE_COLUMNS))}
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH {_PERIOD_ROWS_CTE} SELECT station_id, ts, {", ".join(map(_Z_SCORE_TEMPLATE.format, SCALED_COLUMNS))}
FROM section
"""

QUANTILE_BINS_SQL = f"""
WITH {_PERIOD_ROWS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY edge) AS rank
    FROM ({" UNION ALL ".join(map(_FEATURE_VALUES_TEMPLATE.format, BINNED_COLUMNS))})
),
wanted AS (
    SELECT feature, k::INT AS edge_no, n_values, (k * n_values + 149) // 150 AS rank
    FROM (SELECT feature, count(*) AS n_values FROM ranked GROUP BY feature), range(1, 150) r(k)
)
SELECT feature, edge_no, edge, n_values FROM wanted JOIN ranked USING (feature, rank)
"""

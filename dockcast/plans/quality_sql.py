"""DuckDB reference SQL for the input data quality checks."""

from dockcast.plans.readings_sql import READINGS_CTE
from dockcast.plans.stations_sql import STATIONS_CTE
from dockcast.plans.trips_sql import TRIPS_CTE

INPUT_AUDIT_SQL = f"""
WITH {READINGS_CTE}, {STATIONS_CTE}, {TRIPS_CTE},
placed AS (
    SELECT readings.*, register.station_id AS registered, installation_date, dock_count
    FROM readings LEFT JOIN register USING (station_id)
)
SELECT 'status_repeat' AS check_name, count(*) AS n_checked,
       count(*) - (SELECT count(*) FROM readings) AS n_failed FROM station_status
UNION ALL SELECT 'trip_repeat', count(*), count(*) - count(DISTINCT trip_id) FROM trips
UNION ALL SELECT 'status_unknown_station', count(*), count(*) - count(registered) FROM placed
UNION ALL SELECT 'status_no_weather', count(*),
    count(*) FILTER (date NOT IN (SELECT date FROM weather)) FROM placed
UNION ALL SELECT 'status_before_installation', count(*),
    count(bikes_available) FILTER (date < installation_date) FROM placed
UNION ALL SELECT 'status_over_capacity', count(*),
    count(*) FILTER (bikes_available > dock_count) FROM placed
UNION ALL SELECT 'trip_unreadable_time', count(*),
    count(*) FILTER (start_time IS NULL OR end_time IS NULL) FROM rides
UNION ALL SELECT 'trip_unknown_station', count(*), count(*) - count(*) FILTER (
    start_station_id IN (SELECT station_id FROM stations)
    AND end_station_id IN (SELECT station_id FROM stations)) FROM trips
UNION ALL SELECT 'template_length', count(*), abs(count(*) - (
    SELECT count(*) FROM readings
    WHERE predict = 1 AND date BETWEEN DATE '2014-09-01' AND DATE '2015-08-31'
)) FROM forecast_template
"""

PANEL_COMPLETENESS_SQL = """
WITH months AS (
    SELECT year, month, count(DISTINCT station_id) AS n_expected FROM station_status GROUP BY ALL
)
SELECT make_timestamp(year, month, day, hour, 0, 0) AS ts, count(*) AS n_rows,
       count(DISTINCT station_id) AS n_stations, n_expected,
       n_rows = n_expected AND n_stations = n_expected AS complete
FROM station_status JOIN months USING (year, month) GROUP BY ts, n_expected
"""

STATION_DAY_GAPS_SQL = """
WITH dated AS (SELECT *, make_date(year, month, day) AS date FROM station_status),
grid AS (
    SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM dated GROUP BY station_id
)
SELECT station_id, date, count(hour) AS n_rows, count(DISTINCT hour) AS n_hours,
       count(DISTINCT hour) FILTER (predict = 0 AND bikes_available IS NULL) AS n_missing,
       min(hour) FILTER (bikes_available IS NOT NULL) AS open_hour
FROM grid LEFT JOIN dated USING (station_id, date)
GROUP BY station_id, date
HAVING n_hours <> 24 OR n_rows <> 24 OR open_hour IS NULL OR open_hour > 0
"""

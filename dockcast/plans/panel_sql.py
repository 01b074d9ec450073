"""DuckDB reference SQL for the merged panel."""

from dockcast.plans.readings_sql import READINGS_CTE, nan_to_null_sql
from dockcast.plans.stations_sql import NEAREST_RAIL_CTE, STATIONS_CTE
from dockcast.plans.trips_sql import HOURLY_FLOWS_CTE, TRIPS_CTE
from dockcast.sources.schemas import WEATHER_MEASURES

DAILY_WEATHER_CTE = f"""
daily_weather AS (
    SELECT *, coalesce(precipitation > 0, false) AS rainy_day
    FROM (SELECT date, {nan_to_null_sql(*WEATHER_MEASURES)}, events FROM weather)
)
"""

MERGED_CTE = f"""
{READINGS_CTE}, {TRIPS_CTE}, {HOURLY_FLOWS_CTE}, {DAILY_WEATHER_CTE}, {STATIONS_CTE}, {NEAREST_RAIL_CTE},
merged AS (
    SELECT station_id, ts, date, year, month, day, hour, bikes_available, predict,
           coalesce(hour_start_cus, 0) AS hour_start_cus,
           coalesce(hour_start_sub, 0) AS hour_start_sub, hour_start_total,
           coalesce(hour_end_cus, 0) AS hour_end_cus,
           coalesce(hour_end_sub, 0) AS hour_end_sub, hour_end_total,
           daily_weather.* EXCLUDE (date), register.* EXCLUDE (station_id),
           nearest_rail.* EXCLUDE (station_id)
    FROM readings
    LEFT JOIN hourly_flows USING (station_id, ts)
    LEFT JOIN daily_weather USING (date)
    LEFT JOIN register USING (station_id)
    LEFT JOIN nearest_rail USING (station_id)
)
"""

MERGED_PANEL_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"

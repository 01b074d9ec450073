"""DuckDB reference SQL for the fixed-formula hour-by-hour forecast, using a recursive CTE."""

from dockcast.plans.lags_sql import ROW_LAGS_CTE
from dockcast.plans.readings_sql import READINGS_CTE

RECURSIVE_LAG_FORECAST_SQL = f"""
WITH RECURSIVE {READINGS_CTE}, {ROW_LAGS_CTE},
withheld AS MATERIALIZED (
    SELECT station_id, date, hour, ts,
           coalesce(bikes_available_1hour_lag, -1) AS stored_1,
           coalesce(bikes_available_2hour_lag, -1) AS stored_2,
           coalesce(bikes_available_3hour_lag, -1) AS stored_3,
           coalesce(bikes_available_24hour_lag, -1) AS lag_24
    FROM readings JOIN row_lags USING (station_id, ts) WHERE predict = 1
),
earlier(station_id, date, hour, forecast_1, forecast_2, forecast_3) AS (
    SELECT DISTINCT station_id, date, 0, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM withheld
    UNION ALL
    SELECT station_id, date, hour + 1,
           0.5 * coalesce(forecast_1, stored_1) + 0.2 * coalesce(forecast_2, stored_2)
               + 0.1 * coalesce(forecast_3, stored_3) + 0.2 * lag_24,
           forecast_1, forecast_2
    FROM earlier LEFT JOIN withheld USING (station_id, date, hour) WHERE hour < 23
)
SELECT station_id, ts, coalesce(forecast_1, stored_1) AS lag_1,
       coalesce(forecast_2, stored_2) AS lag_2, coalesce(forecast_3, stored_3) AS lag_3, lag_24,
       0.5 * lag_1 + 0.2 * lag_2 + 0.1 * lag_3 + 0.2 * lag_24 AS prediction
FROM withheld JOIN earlier USING (station_id, date, hour)
"""

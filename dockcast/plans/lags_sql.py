"""DuckDB reference SQL for gap filling and lags, using plain windows partitioned by station."""

from dockcast.plans.readings_sql import READINGS_CTE

_LAGS = (1, 2, 3, 23, 24, 25)


def _lag_columns_sql(expr_template: str) -> str:
    return ", ".join(
        f"{expr_template.format(k=k)} AS bikes_available_{k}hour_lag" for k in _LAGS
    )


ROW_LAGS_CTE = f"""
shifted AS (
    SELECT station_id, ts, {_lag_columns_sql("lag(filled, {k}) OVER forwards")}
    FROM readings WINDOW forwards AS (PARTITION BY station_id ORDER BY ts)
),
row_lags AS (
    SELECT station_id, ts,
           {_lag_columns_sql("last_value(bikes_available_{k}hour_lag IGNORE NULLS) OVER backwards")}
    FROM shifted
    WINDOW backwards AS (PARTITION BY station_id ORDER BY ts DESC ROWS UNBOUNDED PRECEDING)
)
"""

ROW_LAGS_SQL = f"WITH {READINGS_CTE}, {ROW_LAGS_CTE} SELECT * FROM row_lags"

FILLED_LABELS_SQL = f"""
WITH {READINGS_CTE}
SELECT readings.station_id, readings.ts, readings.flag AS predict, counted.bikes_available,
       counted.ts AS source_ts
FROM readings
ASOF LEFT JOIN (FROM readings WHERE bikes_available IS NOT NULL) counted
    ON readings.station_id = counted.station_id AND readings.ts >= counted.ts
"""

SENSOR_OUTAGES_SQL = f"""
WITH {READINGS_CTE},
stretches AS (
    SELECT *, count(bikes_available) OVER (PARTITION BY station_id ORDER BY ts) AS counts_so_far
    FROM readings
)
SELECT station_id, min(ts) FILTER (flag = -1) AS first_ts, max(ts) FILTER (flag = -1) AS last_ts,
       count(*) FILTER (flag = -1) AS n_missing, max(bikes_available) AS filled_with,
       datediff('hour', min(ts) FILTER (bikes_available IS NOT NULL), last_ts) AS stale_hours
FROM stretches GROUP BY station_id, counts_so_far HAVING n_missing > 0
"""

DENSE_PANEL_SQL = f"""
WITH {READINGS_CTE},
grid AS (
    SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM readings GROUP BY station_id
),
dense AS (
    SELECT station_id, ts, flag IS NULL AS inserted, coalesce(flag, -1) AS predict,
           last_value(bikes_available IGNORE NULLS) OVER (
               PARTITION BY station_id ORDER BY ts ROWS UNBOUNDED PRECEDING
           ) AS bikes_available
    FROM grid LEFT JOIN readings USING (station_id, ts)
)
SELECT *, {_lag_columns_sql("lag(bikes_available, {k}) OVER (PARTITION BY station_id ORDER BY ts)")}
FROM dense
"""

"""DuckDB reference SQL for the station jobs."""

from dockcast.plans.readings_sql import nan_to_null_sql

STATIONS_CTE = rf"""
register AS (
    SELECT station_id, {nan_to_null_sql("lat", "long")}, dock_count, city,
           CASE WHEN installation_date LIKE '%0000%' THEN NULL
                WHEN regexp_full_match(installation_date, '\d\d?/\d\d?/\d\d\d\d')
                THEN try_strptime(installation_date, '%m/%d/%Y')
                WHEN regexp_full_match(installation_date, '\d\d\d\d-\d\d-\d\d')
                THEN try_strptime(installation_date, '%Y-%m-%d') END::DATE AS installation_date
    FROM stations
)
"""

_DISTANCE_EXPR = (
    "sqrt((lat * 1000 - lat_st * 1000) ** 2 + (long * 1000 - long_st * 1000) ** 2)"
)

NEAREST_RAIL_CTE = f"""
rail AS (SELECT * REPLACE ({nan_to_null_sql("lat_st", "long_st")}) FROM rail_stations),
nearest_rail AS (
    SELECT station_id, train_station_id, {_DISTANCE_EXPR} AS station_distance,
           train_station_name, lat_st, long_st, route
    FROM register, rail WHERE station_distance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY station_distance, train_station_id
    ) = 1
)
"""

NEAREST_RAIL_STATION_SQL = f"""
WITH {STATIONS_CTE}, {NEAREST_RAIL_CTE}
SELECT station_id, train_station_id, train_station_name, route, station_distance
FROM register LEFT JOIN nearest_rail USING (station_id)
"""

LANDMARK_DISTANCES_SQL = f"""
WITH {STATIONS_CTE}, {NEAREST_RAIL_CTE}
SELECT station_id,
       (SELECT {_DISTANCE_EXPR} FROM rail WHERE train_station_name = 'Grand Terminus, Port Velmar'
        ORDER BY train_station_id LIMIT 1) AS to_terminus,
       (SELECT {_DISTANCE_EXPR} FROM rail WHERE train_station_name = 'Orrin Vale Junction'
        ORDER BY train_station_id LIMIT 1) AS to_junction
FROM register
"""

"""DuckDB reference SQL for the occupancy profiles, computed directly from the history rows."""

from dockcast.plans.readings_sql import READINGS_CTE
from dockcast.plans.splits_sql import ALL_CUTOFFS_CTE, SINGLE_CUTOFF_CTE
from dockcast.plans.stations_sql import STATIONS_CTE

OCCUPANCY_CTE = """
history AS (
    SELECT cutoff, station_id, ts, week_num, hour, predict, city, dock_count,
           filled AS level, filled - opening AS change
    FROM readings JOIN register USING (station_id)
    JOIN cutoffs ON date >= cutoff - 91 AND date < cutoff
    WHERE date >= installation_date AND filled IS NOT NULL
      AND (bikes_available IS NOT NULL OR predict = 1)
),
slot_profiles AS (
    SELECT cutoff, station_id, week_num, hour, count(*) AS n_rows, avg(level) AS mean_sid_level,
           avg(change) AS mean_sid_fluctuation, var_samp(level) AS var_sid_bikes_available,
           count(*) FILTER (level < 3) AS sid_empty_count,
           count(*) FILTER (level > dock_count - 3) AS sid_full_count
    FROM history GROUP BY ALL
),
city_profiles AS (
    SELECT cutoff, city, week_num, hour, count(*) AS n_rows, avg(level) AS mean_city_level,
           avg(change) AS mean_city_fluctuation, var_samp(level) AS var_city_level,
           count(*) FILTER (level < 3) AS city_empty_count,
           count(*) FILTER (level > dock_count - 3) AS city_full_count
    FROM history WHERE city IS NOT NULL GROUP BY ALL
)
"""

SLOT_PROFILES_AT_CUTOFF_CTE = (
    f"{READINGS_CTE}, {STATIONS_CTE}, {SINGLE_CUTOFF_CTE}, {OCCUPANCY_CTE}"
)

OBSERVED_HISTORY_SQL = f"""
WITH {SLOT_PROFILES_AT_CUTOFF_CTE} SELECT * EXCLUDE (cutoff, city, dock_count) FROM history
"""

STATION_SLOT_PROFILE_SQL = f"""
WITH {SLOT_PROFILES_AT_CUTOFF_CTE} SELECT * EXCLUDE (cutoff) FROM slot_profiles
"""

CITY_SLOT_PROFILE_SQL = f"""
WITH {SLOT_PROFILES_AT_CUTOFF_CTE} SELECT * EXCLUDE (cutoff) FROM city_profiles
"""

ALL_SLOT_PROFILES_SQL = f"""
WITH {READINGS_CTE}, {STATIONS_CTE}, {ALL_CUTOFFS_CTE}, {OCCUPANCY_CTE} SELECT * FROM slot_profiles
"""

LEAK_FREE_FEATURES_SQL = f"""
WITH {READINGS_CTE}, {STATIONS_CTE},
monthly AS (SELECT *, make_date(year, month, 1) AS cutoff FROM readings),
cutoffs AS (SELECT DISTINCT cutoff FROM monthly), {OCCUPANCY_CTE}
SELECT station_id, ts, cutoff, mean_sid_level, mean_sid_fluctuation, var_sid_bikes_available,
       sid_empty_count, sid_full_count
FROM monthly LEFT JOIN slot_profiles USING (cutoff, station_id, week_num, hour)
"""

HOTSPOTS_SQL = f"""
WITH {SLOT_PROFILES_AT_CUTOFF_CTE},
hits AS (
    SELECT 'empty' AS kind, sid_empty_count AS n_hits, * FROM slot_profiles
    UNION ALL SELECT 'full', sid_full_count, * FROM slot_profiles
)
SELECT city, kind, (row_number() OVER (
           PARTITION BY city, kind ORDER BY n_hits DESC, station_id, week_num, hour
       ))::INT AS place, station_id, week_num, hour, n_hits, n_rows
FROM hits JOIN register USING (station_id)
WHERE city IS NOT NULL AND n_hits > 0 QUALIFY place <= 10
"""

"""DuckDB reference SQL for the cutoff features, computed by joining each profile to every row."""

from dockcast.plans.encodings_sql import ENCODINGS_CTE
from dockcast.plans.flow_profiles_sql import FLOW_PROFILES_CTE, grain_features_sql
from dockcast.plans.occupancy_sql import OCCUPANCY_CTE
from dockcast.plans.readings_sql import READINGS_CTE
from dockcast.plans.splits_sql import FOLDS_CTE, SINGLE_CUTOFF_CTE
from dockcast.plans.stations_sql import STATIONS_CTE
from dockcast.plans.trips_sql import TRIPS_CTE


def _coalesce_defaults_sql(grain: str) -> str:
    defaults = {
        f"{grain}_{side}_{measure}": default
        for side in ("start", "end")
        for measure, default in {
            "cus": 0,
            "sub": 0,
            "total": 0,
            "sub_ratio": 0.5,
        }.items()
    }
    defaults[f"{grain}_trip_fluc"] = 0
    return ", ".join(
        f"coalesce({name}, {value}) AS {name}" for name, value in defaults.items()
    )


# Requires a `cutoffs` CTE and a `wanted` CTE with a `cutoff` column.
CUTOFF_FEATURES_CTE = f"""
{FLOW_PROFILES_CTE}, {OCCUPANCY_CTE}, {ENCODINGS_CTE},
cutoff_features AS (
    SELECT cutoff, station_id, ts,
           {_coalesce_defaults_sql("wh")}, {_coalesce_defaults_sql("week")}, {_coalesce_defaults_sql("sid")},
           mean_sid_fluctuation, mean_city_fluctuation, mean_sid_level, mean_city_level,
           target_enc_sid, target_enc_city, fluc_enc_sid, fluc_enc_city,
           sid_empty_count, sid_full_count, city_empty_count, city_full_count,
           var_sid_bikes_available, var_sid_bikes_available AS var_city_bikes_available
    FROM wanted
    LEFT JOIN encodings USING (cutoff, station_id)
    LEFT JOIN ({grain_features_sql("wh", "cutoff, station_id, week_num, hour")})
        USING (cutoff, station_id, week_num, hour)
    LEFT JOIN ({grain_features_sql("week", "cutoff, station_id, week_num")})
        USING (cutoff, station_id, week_num)
    LEFT JOIN ({grain_features_sql("sid", "cutoff, station_id")}) USING (cutoff, station_id)
    LEFT JOIN slot_profiles USING (cutoff, station_id, week_num, hour)
    LEFT JOIN city_profiles USING (cutoff, city, week_num, hour)
)
"""

CUTOFF_FEATURES_SQL = f"""
WITH {READINGS_CTE}, {STATIONS_CTE}, {TRIPS_CTE}, {SINGLE_CUTOFF_CTE},
wanted AS (SELECT * FROM readings, cutoffs), {CUTOFF_FEATURES_CTE}
SELECT * EXCLUDE (cutoff) FROM cutoff_features
"""


def _window_encoding_sql(target: str, key: str, window: str) -> str:
    has_min_samples = f"{key} IS NOT NULL AND count({target}) OVER {window} >= 2"
    return (
        f"if({has_min_samples}, avg({target}) OVER {window}, avg({target}) OVER whole)"
    )


def _city_slot_window_sql(aggregate: str) -> str:
    return f"CASE WHEN city IS NOT NULL THEN {aggregate} OVER city_slot END"


TRAIN_WINDOW_FEATURES_SQL = f"""
WITH {READINGS_CTE}, {STATIONS_CTE}, {FOLDS_CTE},
windows AS (
    SELECT scheme, fold, unnest([valid_start, test_start]) AS cutoff,
           coalesce(valid_start - to_months(months), DATE '2013-09-01')::DATE AS train_start
    FROM folds, (VALUES ('rolling_1', 1), ('rolling_3', 3), ('expanding', NULL)) s(scheme, months)
),
history AS (
    SELECT *, filled AS level, filled - opening AS change
    FROM readings JOIN register USING (station_id)
    JOIN windows ON date >= greatest(train_start, cutoff - 91) AND date < cutoff
    WHERE date >= installation_date AND filled IS NOT NULL AND flag <> -1
)
SELECT scheme, fold, cutoff, station_id, week_num, hour, train_start, count(*) OVER slot AS n_rows,
       avg(change) OVER slot AS mean_sid_fluctuation,
       {_city_slot_window_sql("avg(change)")} AS mean_city_fluctuation,
       avg(level) OVER slot AS mean_sid_level,
       {_city_slot_window_sql("avg(level)")} AS mean_city_level,
       {_window_encoding_sql("level", "station_id", "station")} AS target_enc_sid,
       {_window_encoding_sql("level", "city", "town")} AS target_enc_city,
       {_window_encoding_sql("change", "station_id", "station")} AS fluc_enc_sid,
       {_window_encoding_sql("change", "city", "town")} AS fluc_enc_city,
       count(*) FILTER (level < 3) OVER slot AS sid_empty_count,
       count(*) FILTER (level > dock_count - 3) OVER slot AS sid_full_count,
       {_city_slot_window_sql("count(*) FILTER (level < 3)")} AS city_empty_count,
       {_city_slot_window_sql("count(*) FILTER (level > dock_count - 3)")} AS city_full_count,
       var_samp(level) OVER slot AS var_sid_bikes_available,
       var_samp(level) OVER slot AS var_city_bikes_available
FROM history
WINDOW whole AS (PARTITION BY scheme, fold, cutoff),
       town AS (PARTITION BY scheme, fold, cutoff, city),
       station AS (PARTITION BY scheme, fold, cutoff, station_id),
       city_slot AS (PARTITION BY scheme, fold, cutoff, city, week_num, hour),
       slot AS (PARTITION BY scheme, fold, cutoff, station_id, week_num, hour)
QUALIFY ts = min(ts) OVER slot
"""

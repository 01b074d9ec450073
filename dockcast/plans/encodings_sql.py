"""DuckDB reference SQL for the station and city target encodings."""

from dockcast.plans.occupancy_sql import SLOT_PROFILES_AT_CUTOFF_CTE


def _target_encoding_sql(target: str, key: str) -> str:
    return f"""coalesce(
        (SELECT avg({target}) FROM history h WHERE h.cutoff = m.cutoff AND h.{key} = m.{key}
         HAVING count({target}) >= 2),
        (SELECT avg({target}) FROM history h WHERE h.cutoff = m.cutoff))"""


def _leave_one_out_mean_sql(target: str, key: str) -> str:
    return f"""coalesce(
        CASE WHEN {key} IS NOT NULL THEN avg({target}) OVER (
            PARTITION BY {key}
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) END,
        avg({target}) OVER ())"""


ENCODINGS_CTE = f"""
members AS (
    SELECT cutoff, station_id, city
    FROM (SELECT DISTINCT station_id FROM readings) LEFT JOIN register USING (station_id), cutoffs
),
encodings AS (
    SELECT m.*,
           {_target_encoding_sql("level", "station_id")} AS target_enc_sid,
           {_target_encoding_sql("level", "city")} AS target_enc_city,
           {_target_encoding_sql("change", "station_id")} AS fluc_enc_sid,
           {_target_encoding_sql("change", "city")} AS fluc_enc_city
    FROM members m
)
"""

TARGET_ENCODINGS_SQL = f"""
WITH {SLOT_PROFILES_AT_CUTOFF_CTE}, {ENCODINGS_CTE} SELECT * EXCLUDE (cutoff, city) FROM encodings
"""

LEAVE_ONE_OUT_SQL = f"""
WITH {SLOT_PROFILES_AT_CUTOFF_CTE}
SELECT station_id, ts,
       {_leave_one_out_mean_sql("level", "station_id")} AS loo_level_sid,
       {_leave_one_out_mean_sql("level", "city")} AS loo_level_city,
       {_leave_one_out_mean_sql("change", "station_id")} AS loo_change_sid,
       {_leave_one_out_mean_sql("change", "city")} AS loo_change_city
FROM history
"""

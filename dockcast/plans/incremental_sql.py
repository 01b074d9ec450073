"""DuckDB reference SQL for the incremental jobs, computing their results as a full rebuild."""

from dockcast.plans.flow_profiles_sql import FLOW_PROFILES_CTE
from dockcast.plans.lags_sql import ROW_LAGS_CTE
from dockcast.plans.readings_sql import READINGS_CTE
from dockcast.plans.splits_sql import LAST_TWO_CUTOFFS_CTE
from dockcast.plans.trips_sql import HOURLY_FLOWS_CTE, TRIPS_CTE

UPSERTED_PANEL_SQL = f"""
WITH {READINGS_CTE}, {TRIPS_CTE}, {HOURLY_FLOWS_CTE},
late AS (
    SELECT DISTINCT station_id, ts, true AS touched FROM legs
    WHERE is_customer + is_subscriber > 0 AND (end_time IS NULL OR end_time >= DATE '2015-07-01')
)
SELECT station_id, ts, bikes_available,
       coalesce(hour_start_cus, 0) AS hour_start_cus, coalesce(hour_start_sub, 0) AS hour_start_sub,
       coalesce(hour_end_cus, 0) AS hour_end_cus, coalesce(hour_end_sub, 0) AS hour_end_sub,
       CASE WHEN date >= DATE '2015-07-01' THEN 'inserted'
            WHEN touched THEN 'updated' ELSE 'kept' END AS outcome
FROM readings LEFT JOIN hourly_flows USING (station_id, ts) LEFT JOIN late USING (station_id, ts)
"""

APPENDED_FEATURES_SQL = f"""
WITH {READINGS_CTE}, {ROW_LAGS_CTE}
SELECT station_id, ts, flag AS predict, filled AS bikes_available, opening AS bikes_available_at0,
       COLUMNS('hour_lag$')
FROM readings JOIN row_lags USING (station_id, ts) WHERE date >= DATE '2015-08-01'
"""

FLOW_PROFILE_CHANGES_SQL = f"""
WITH {TRIPS_CTE}, {LAST_TWO_CUTOFFS_CTE}, {FLOW_PROFILES_CTE}
SELECT station_id, week_num, hour,
       coalesce(max(start_total) FILTER (month(cutoff) = 7), 0) AS old_starts,
       coalesce(max(end_total) FILTER (month(cutoff) = 7), 0) AS old_ends,
       coalesce(max(start_total) FILTER (month(cutoff) = 8), 0) AS new_starts,
       coalesce(max(end_total) FILTER (month(cutoff) = 8), 0) AS new_ends,
       CASE WHEN old_starts + old_ends = 0 THEN 'inserted'
            WHEN new_starts + new_ends = 0 THEN 'deleted'
            WHEN old_starts = new_starts AND old_ends = new_ends THEN 'kept'
            ELSE 'updated' END AS outcome
FROM flow_profiles WHERE grain = 'wh' AND start_total + end_total > 0
GROUP BY station_id, week_num, hour
"""

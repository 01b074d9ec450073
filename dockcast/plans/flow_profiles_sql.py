"""DuckDB reference SQL for the flow profiles, cross joining every trip leg with every cutoff."""

from dockcast.plans.splits_sql import ALL_CUTOFFS_CTE, SINGLE_CUTOFF_CTE
from dockcast.plans.trips_sql import TRIPS_CTE

FLOW_PROFILES_CTE = """
grains(grain, lookback) AS (VALUES ('wh', 182), ('week', 91), ('sid', 91)),
flow_profiles AS (
    SELECT cutoff, grain, station_id,
           CASE WHEN grain = 'sid' THEN -1 ELSE isodow(ts) - 1 END::INT AS week_num,
           CASE WHEN grain = 'wh' THEN hour(ts) ELSE -1 END::INT AS hour,
           count(*) FILTER (side = 'start' AND is_customer = 1) AS start_cus,
           count(*) FILTER (side = 'start' AND is_subscriber = 1) AS start_sub,
           start_cus + start_sub AS start_total,
           coalesce(start_sub / nullif(start_total, 0), 0.5) AS start_sub_ratio,
           count(*) FILTER (side = 'end' AND is_customer = 1) AS end_cus,
           count(*) FILTER (side = 'end' AND is_subscriber = 1) AS end_sub,
           end_cus + end_sub AS end_total,
           coalesce(end_sub / nullif(end_total, 0), 0.5) AS end_sub_ratio,
           CASE WHEN min(side) < max(side) THEN end_total - start_total ELSE 0 END AS trip_fluc
    FROM legs, cutoffs, grains
    WHERE start_time >= cutoff - lookback AND end_time < cutoff
    GROUP BY 1, 2, 3, 4, 5
)
"""


def grain_features_sql(grain: str, keys: str) -> str:
    """Build a query for one grain of the `flow_profiles` CTE, aliasing measures as features."""
    measures = rf"""COLUMNS('^(start|end|trip)_.*') AS "{grain}_\0" """
    return f"SELECT {keys}, {measures} FROM flow_profiles WHERE grain = '{grain}'"


TRAILING_TRIPS_SQL = f"""
WITH {TRIPS_CTE}, {SINGLE_CUTOFF_CTE}
SELECT trip_id, side, station_id, ts, is_customer, is_subscriber
FROM legs, cutoffs WHERE start_time >= cutoff - 182 AND end_time < cutoff
"""

_FLOW_PROFILES_AT_CUTOFF_CTE = (
    f"WITH {TRIPS_CTE}, {SINGLE_CUTOFF_CTE}, {FLOW_PROFILES_CTE}"
)

SLOT_FLOW_PROFILE_SQL = f"{_FLOW_PROFILES_AT_CUTOFF_CTE} {grain_features_sql('wh', 'station_id, week_num, hour')}"
WEEKDAY_FLOW_PROFILE_SQL = f"{_FLOW_PROFILES_AT_CUTOFF_CTE} {grain_features_sql('week', 'station_id, week_num')}"
STATION_FLOW_PROFILE_SQL = (
    f"{_FLOW_PROFILES_AT_CUTOFF_CTE} {grain_features_sql('sid', 'station_id')}"
)
ALL_FLOW_PROFILES_SQL = f"WITH {TRIPS_CTE}, {ALL_CUTOFFS_CTE}, {FLOW_PROFILES_CTE} SELECT * FROM flow_profiles"

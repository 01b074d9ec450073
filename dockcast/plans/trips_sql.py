"""DuckDB reference SQL for the trip jobs."""


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '%/0000 %'
                    THEN try_strptime({column}, '%m/%d/%Y %H:%M') END"""


TRIPS_CTE = f"""
timed_trips AS (
    SELECT *, {_parse_timestamp_sql("start_date")} AS start_time, {_parse_timestamp_sql("end_date")} AS end_time,
           coalesce(subscription_type = 'Customer', false)::INT AS is_customer,
           coalesce(subscription_type = 'Subscriber', false)::INT AS is_subscriber
    FROM trips
),
rides AS (
    SELECT *, CASE WHEN start_time IS NULL THEN 'bad_start'
                   WHEN end_time IS NULL THEN 'bad_end'
                   WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'no_station'
                   WHEN end_time < start_time THEN 'ends_before_start' END AS problem
    FROM timed_trips
),
legs AS (
    SELECT * FROM (
        SELECT 'start' AS side, start_station_id AS station_id,
               date_trunc('hour', start_time) AS ts, * FROM rides
        UNION ALL
        SELECT 'end', end_station_id, date_trunc('hour', end_time), * FROM rides
    ) WHERE station_id IS NOT NULL AND ts IS NOT NULL
)
"""

HOURLY_FLOWS_CTE = """
hourly_flows AS (
    SELECT station_id, ts,
           count(*) FILTER (side = 'start' AND is_customer = 1) AS hour_start_cus,
           count(*) FILTER (side = 'start' AND is_subscriber = 1) AS hour_start_sub,
           (sum(is_customer + is_subscriber) FILTER (side = 'start'))::BIGINT AS hour_start_total,
           count(*) FILTER (side = 'end' AND is_customer = 1) AS hour_end_cus,
           count(*) FILTER (side = 'end' AND is_subscriber = 1) AS hour_end_sub,
           (sum(is_customer + is_subscriber) FILTER (side = 'end'))::BIGINT AS hour_end_total
    FROM legs GROUP BY station_id, ts
)
"""

PREPARED_TRIPS_SQL = f"""
WITH {TRIPS_CTE}
SELECT trip_id, start_station_id, end_station_id,
       date_trunc('hour', start_time) AS start_ts, date_trunc('hour', end_time) AS end_ts,
       (isodow(start_time) - 1)::INT AS start_week, hour(start_time)::INT AS start_hour,
       (isodow(end_time) - 1)::INT AS end_week, hour(end_time)::INT AS end_hour,
       is_customer, is_subscriber, problem
FROM rides
"""

HOURLY_STATION_FLOWS_SQL = f"""
WITH {TRIPS_CTE}
SELECT side, station_id, ts, sum(is_customer)::BIGINT AS n_customer,
       sum(is_subscriber)::BIGINT AS n_subscriber,
       sum(is_customer + is_subscriber)::BIGINT AS n_total
FROM legs GROUP BY side, station_id, ts
"""

SUBSCRIPTION_ONE_HOT_SQL = """
WITH found AS (
    SELECT coalesce(list(category ORDER BY category), []) AS categories
    FROM (SELECT DISTINCT subscription_type AS category FROM trips) WHERE category IS NOT NULL
),
encoded AS (
    SELECT rider, [coalesce(category = rider, false)::INT FOR category IN categories] AS indicators
    FROM (SELECT DISTINCT subscription_type AS rider FROM trips), found
)
SELECT trip_id, 'subscription_type_' || subscription_type AS indicator_name, indicators
FROM trips JOIN encoded ON subscription_type IS NOT DISTINCT FROM rider
"""

"""DuckDB reference SQL for the feature table and its components."""

from dockcast.plans.lags_sql import ROW_LAGS_CTE
from dockcast.plans.panel_sql import MERGED_CTE
from dockcast.plans.readings_sql import READINGS_CTE
from dockcast.plans.stations_sql import STATIONS_CTE

CALENDAR_CTE = """
all_days AS (
    SELECT unnest(generate_series(min(date) - 3, max(date) + 3, INTERVAL 1 DAY))::DATE AS date
    FROM readings
),
day_kinds AS (
    SELECT date,
           strftime(date, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
               OR (strftime(date, '%m-%d') = '06-19' AND year(date) >= 2021) AS fixed,
           (day(date) + 6) // 7 || strftime(date, ' %a %b')
               IN ('3 Mon Jan', '3 Mon Feb', '1 Mon Sep', '2 Mon Oct', '4 Thu Nov')
               OR (strftime(date, '%a %b') = 'Mon May' AND month(date + 7) = 6) AS moving
    FROM all_days
),
days_off AS (
    SELECT date, (
        isodow(date) >= 6 OR fixed OR moving
        OR (isodow(date) = 5 AND lead(fixed) OVER (ORDER BY date))
        OR (isodow(date) = 1 AND lag(fixed) OVER (ORDER BY date))
    )::INT AS holiday
    FROM day_kinds
),
calendar AS (
    SELECT logged.date, today.holiday, yesterday.holiday AS holiday_day_before,
           CASE WHEN month IN (2, 3, 4) THEN 1 WHEN month IN (5, 6, 7) THEN 2
                WHEN month IN (8, 9, 10) THEN 3 ELSE 4 END AS season,
           year || '_' || month AS month_key,
           (dense_rank() OVER (ORDER BY year, month) - 1)::INT AS yr_month
    FROM (SELECT DISTINCT date, year, month FROM readings) logged
    JOIN days_off today ON today.date = logged.date
    JOIN days_off yesterday ON yesterday.date = logged.date - 1
)
"""

FEATURES_CTE = f"""
{MERGED_CTE}, {ROW_LAGS_CTE}, {CALENDAR_CTE},
features AS (
    SELECT merged.* REPLACE (filled AS bikes_available, flag AS predict), labelled,
           week_num, holiday, holiday AS holiday_1day_lag, yr_month, season,
           (date - installation_date)::INT AS from_installation_date,
           max_temperature - min_temperature AS temperature_difference,
           (dense_rank() OVER (ORDER BY events NULLS LAST) - 1)::INT AS le_events,
           (dense_rank() OVER (ORDER BY city NULLS LAST) - 1)::INT AS le_city,
           (dense_rank() OVER (ORDER BY route NULLS LAST) - 1)::INT AS le_route,
           opening AS bikes_available_at0, opening / nullif(dock_count, 0) AS ratio_at0,
           merged.bikes_available - opening AS fluctuation, row_lags.* EXCLUDE (station_id, ts)
    FROM merged
    JOIN (SELECT station_id, ts, week_num, flag, labelled, opening, filled FROM readings)
        USING (station_id, ts)
    JOIN row_lags USING (station_id, ts)
    JOIN calendar USING (date)
)
"""

FEATURE_TABLE_SQL = f"""
WITH {FEATURES_CTE}
SELECT station_id, ts, bikes_available, predict, week_num, holiday, holiday_1day_lag, yr_month,
       season, from_installation_date, temperature_difference, le_events, le_city, le_route,
       bikes_available_at0, ratio_at0, fluctuation, COLUMNS('hour_lag$')
FROM features
"""

CALENDAR_FEATURES_SQL = f"""
WITH {READINGS_CTE}, {CALENDAR_CTE}
SELECT station_id, ts, week_num, calendar.* EXCLUDE (date) FROM readings JOIN calendar USING (date)
"""

DAY_OPEN_FEATURES_SQL = f"""
WITH {READINGS_CTE}, {STATIONS_CTE}
SELECT station_id, ts, opening AS bikes_available_at0, opening / nullif(dock_count, 0) AS ratio_at0,
       bikes_available - opening AS fluctuation,
       (date - installation_date)::INT AS from_installation_date
FROM readings LEFT JOIN register USING (station_id)
"""

CATEGORY_CODES_SQL = f"""
WITH {MERGED_CTE},
categories AS (
    SELECT 'events' AS column_name, events AS category FROM merged
    UNION ALL SELECT 'city', city FROM merged
    UNION ALL SELECT 'route', route FROM merged
)
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1)::INT AS code,
       category, count(*) AS n_rows
FROM categories GROUP BY column_name, category
"""

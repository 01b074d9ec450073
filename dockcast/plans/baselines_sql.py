"""DuckDB reference SQL for the profile model backtests, computed from every row of every fold."""

from dockcast.plans.occupancy_sql import OCCUPANCY_CTE
from dockcast.plans.readings_sql import READINGS_CTE
from dockcast.plans.splits_sql import ALL_CUTOFFS_CTE, FOLD_ROWS_CTE, FOLDS_CTE
from dockcast.plans.stations_sql import STATIONS_CTE

_SCORED_CTE = f"""
{FOLD_ROWS_CTE},
slot_means AS (
    SELECT fold, station_id, week_num, hour, avg(actual) AS mean_level,
           avg(actual - opening) AS mean_change
    FROM fold_rows WHERE split = 'train' GROUP BY ALL
),
scored AS (
    SELECT *, opening + coalesce(mean_change, 0) AS prediction, prediction - actual AS error
    FROM fold_rows LEFT JOIN slot_means USING (fold, station_id, week_num, hour)
    WHERE split IN ('valid', 'holdout')
)
"""

PROFILE_BACKTEST_CTE = f"{READINGS_CTE}, {FOLDS_CTE}, {_SCORED_CTE}"

BASELINE_FORECASTS_SQL = f"""
WITH {READINGS_CTE}, {STATIONS_CTE}, {ALL_CUTOFFS_CTE}, {OCCUPANCY_CTE}, {FOLDS_CTE}, {FOLD_ROWS_CTE}
SELECT station_id, ts, fold, split, cutoff, actual,
       opening + coalesce(mean_sid_fluctuation, 0) AS prediction
FROM fold_rows LEFT JOIN slot_profiles USING (cutoff, station_id, week_num, hour)
WHERE split IN ('holdout', 'score')
"""

TRAIN_WINDOWS_SQL = f"""
WITH {READINGS_CTE},
rolling AS (WITH {FOLDS_CTE} SELECT * FROM folds),
folds AS (
    SELECT scheme || '/' || fold AS fold, scheme, fold AS number, valid_start, test_start, test_end,
           CASE scheme WHEN 'rolling_11' THEN train_start WHEN 'expanding' THEN DATE '2013-09-01'
                ELSE valid_start - INTERVAL 3 MONTH END::DATE AS train_start
    FROM rolling, (VALUES ('rolling_11'), ('rolling_3'), ('expanding')) schemes(scheme)
),
{_SCORED_CTE},
trained AS (SELECT fold, count(*) AS n FROM fold_rows WHERE split = 'train' GROUP BY fold)
SELECT scheme, number AS fold, train_start, coalesce(trained.n, 0) AS n_train,
       count(*) FILTER (split = 'valid') AS n_valid,
       count(*) FILTER (split = 'holdout') AS n_holdout,
       sqrt(avg(error * error) FILTER (split = 'valid')) AS valid_rmse,
       sqrt(avg(error * error) FILTER (split = 'holdout')) AS holdout_rmse
FROM folds LEFT JOIN trained USING (fold) LEFT JOIN scored USING (fold)
GROUP BY 1, 2, 3, 4
"""

LEADERBOARD_SQL = f"""
WITH {PROFILE_BACKTEST_CTE},
models(model) AS (
    VALUES ('train_mean'), ('slot_mean'), ('opening'), ('opening_plus_change'), ('blend')
),
train_means AS (
    SELECT fold, avg(actual) AS train_mean FROM fold_rows WHERE split = 'train' GROUP BY fold
),
per_fold AS (
    SELECT model, count(*) AS n, sum((actual - CASE model
        WHEN 'train_mean' THEN train_mean
        WHEN 'slot_mean' THEN coalesce(mean_level, train_mean)
        WHEN 'opening' THEN opening
        WHEN 'opening_plus_change' THEN prediction
        ELSE (train_mean + coalesce(mean_level, train_mean) + opening + prediction) / 4
    END) ** 2) AS squared
    FROM scored JOIN train_means USING (fold), models WHERE split = 'holdout' GROUP BY model, fold
)
SELECT model, count(n)::INT AS n_folds, coalesce(sum(n), 0)::BIGINT AS n_rows,
       avg(sqrt(squared / n)) AS score, sqrt(sum(squared) / sum(n)) AS pooled_rmse
FROM models LEFT JOIN per_fold USING (model) GROUP BY model
"""

ERROR_BREAKDOWN_SQL = f"""
WITH {PROFILE_BACKTEST_CTE}
SELECT station_id, hour, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, max(abs(error)) AS max_error
FROM scored WHERE split = 'holdout' GROUP BY ALL
"""

SORTED_ERRORS_BY_HOUR_SQL = f"""
WITH {PROFILE_BACKTEST_CTE}
SELECT hour, list(abs(error) ORDER BY abs(error)) AS errors
FROM scored WHERE split = 'holdout' GROUP BY hour
"""

FORECAST_TRACE_SQL = f"""
WITH {PROFILE_BACKTEST_CTE}
SELECT fold, split,
       (row_number() OVER (PARTITION BY fold, split ORDER BY station_id, ts) - 1)::INT AS place,
       station_id, ts, actual, prediction,
       sqrt(avg(error * error) OVER (PARTITION BY fold, split)) AS split_rmse
FROM scored QUALIFY place < 230
"""

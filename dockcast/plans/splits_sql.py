"""DuckDB reference SQL for the default folds, their cutoffs and their splits."""

from dockcast.plans.readings_sql import READINGS_CTE

SINGLE_CUTOFF_CTE = "cutoffs AS (SELECT DATE '2015-07-01' AS cutoff)"
LAST_TWO_CUTOFFS_CTE = (
    "cutoffs(cutoff) AS (VALUES (DATE '2015-07-01'), (DATE '2015-08-01'))"
)
ALL_CUTOFFS_CTE = """
cutoffs AS (SELECT (DATE '2014-08-01' + to_months(n))::DATE AS cutoff FROM range(13) r(n))
"""

FOLDS_CTE = """
folds AS (
    SELECT n::INT AS fold,
           (DATE '2013-09-01' + to_months(n))::DATE AS train_start,
           (DATE '2014-08-01' + to_months(n))::DATE AS valid_start,
           (DATE '2014-09-01' + to_months(n))::DATE AS test_start,
           (DATE '2014-10-01' + to_months(n))::DATE AS test_end
    FROM range(12) r(n)
)
"""

FOLD_ROWS_CTE = """
fold_rows AS (
    SELECT readings.*, fold,
           CASE WHEN predict = 1 THEN 'score' WHEN date < valid_start THEN 'train'
                WHEN date < test_start THEN 'valid' ELSE 'holdout' END AS split,
           CASE WHEN predict = 1 THEN test_start ELSE valid_start END AS cutoff,
           CASE WHEN predict = 0 THEN bikes_available END AS actual
    FROM readings JOIN folds ON date >= train_start AND date < test_end
    WHERE labelled OR (predict = 1 AND date >= test_start)
)
"""

FOLD_LABELS_SQL = f"""
WITH {READINGS_CTE}, {FOLDS_CTE}, {FOLD_ROWS_CTE} SELECT station_id, ts, fold, split, actual FROM fold_rows
"""

FOLD_SPLITS_SQL = f"""
WITH {READINGS_CTE}, {FOLDS_CTE}, {FOLD_ROWS_CTE}
SELECT fold, split, station_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(actual) AS label_sum
FROM fold_rows GROUP BY ALL
"""

"""DuckDB reference SQL for model input drift, computed over all rows of all folds."""

from dockcast.plans.cutoff_features_sql import CUTOFF_FEATURES_CTE
from dockcast.plans.dataset_sql import MODEL_INPUTS
from dockcast.plans.features_sql import FEATURES_CTE
from dockcast.plans.splits_sql import ALL_CUTOFFS_CTE, FOLD_ROWS_CTE, FOLDS_CTE

MODEL_INPUT_DRIFT_SQL = f"""
WITH {FEATURES_CTE}, {FOLDS_CTE}, {FOLD_ROWS_CTE}, {ALL_CUTOFFS_CTE},
compared AS (SELECT * FROM fold_rows WHERE split IN ('train', 'score')),
wanted AS (SELECT DISTINCT cutoff, station_id, ts, week_num, hour FROM compared), {CUTOFF_FEATURES_CTE},
inputs AS (
    SELECT fold, split = 'train' AS trained, {MODEL_INPUTS}
    FROM (SELECT fold, split, cutoff, station_id, ts FROM compared)
    JOIN features USING (station_id, ts) JOIN cutoff_features USING (cutoff, station_id, ts)
    UNION ALL BY NAME SELECT fold FROM folds
),
points AS (
    SELECT fold, feature, round(value, 9) AS point,
           count(*) FILTER (trained) AS t, count(*) FILTER (NOT trained) AS s,
           sum(value) FILTER (trained) AS t_sum, sum(value) FILTER (NOT trained) AS s_sum
    FROM (SELECT fold, trained, COLUMNS(* EXCLUDE (fold, trained))::DOUBLE FROM inputs)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (fold, trained))))
    GROUP BY ALL
),
shares AS (
    SELECT *, sum(t) OVER up_to AS t_so_far, sum(s) OVER up_to AS s_so_far,
           nullif(sum(t) OVER whole, 0) AS t_all, nullif(sum(s) OVER whole, 0) AS s_all
    FROM points WHERE point IS NOT NULL
    WINDOW whole AS (PARTITION BY fold, feature),
           up_to AS (PARTITION BY fold, feature ORDER BY point)
),
known AS (
    SELECT fold, feature, sum(t_sum) / max(t_all) AS train_mean,
           sum(s_sum) / max(s_all) AS score_mean,
           (sum(if(t = 0 AND t_so_far IN (0, t_all), s, 0)) FILTER (t_all + s_all > 0))::BIGINT
               AS n_outside,
           max(abs(t_so_far / t_all - s_so_far / s_all)) AS max_gap
    FROM shares GROUP BY ALL
),
sizes AS (
    SELECT fold, feature, sum(t)::BIGINT AS n_train, sum(s)::BIGINT AS n_score,
           sum(if(point IS NULL, t, 0))::BIGINT AS train_missing,
           sum(if(point IS NULL, s, 0))::BIGINT AS score_missing
    FROM points GROUP BY ALL
)
SELECT * FROM sizes LEFT JOIN known USING (fold, feature)
"""

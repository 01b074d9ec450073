"""DuckDB reference SQL for the model dataset of the last fold."""

from dockcast.plans.cutoff_features_sql import CUTOFF_FEATURES_CTE
from dockcast.plans.features_sql import FEATURES_CTE
from dockcast.plans.splits_sql import FOLD_ROWS_CTE, FOLDS_CTE, LAST_TWO_CUTOFFS_CTE
from dockcast.sources.schemas import WEATHER_MEASURES

MODEL_INPUTS = f"""
station_id, month, day, hour, week_num, holiday, holiday_1day_lag, yr_month,
lat, long, dock_count, from_installation_date, station_distance,
{", ".join(WEATHER_MEASURES)}, temperature_difference, ratio_at0, COLUMNS('_2.hour_lag$'),
COLUMNS('_enc_'), COLUMNS('^(wh|week|sid)_(start|end|trip)_'),
COLUMNS('_(empty|full)_count$'), COLUMNS('^var_')
"""

FOLD_DATASET_SQL = f"""
WITH {FEATURES_CTE}, {FOLDS_CTE}, {FOLD_ROWS_CTE}, {LAST_TWO_CUTOFFS_CTE},
wanted AS (SELECT * FROM fold_rows WHERE fold = 11), {CUTOFF_FEATURES_CTE}
SELECT station_id, * EXCLUDE (station_id) FROM (
    SELECT ts, split, cutoff, actual, {MODEL_INPUTS}
    FROM (SELECT station_id, ts, split, cutoff, actual FROM wanted)
    JOIN features USING (station_id, ts)
    JOIN cutoff_features USING (cutoff, station_id, ts)
)
"""

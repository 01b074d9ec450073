"""Helpers for validating model results against per-fold ground truth computed in SQL."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dockcast.plans.lags_sql import ROW_LAGS_SQL
from dockcast.plans.splits_sql import FOLD_LABELS_SQL
from tests.comparison import run_sql

KEY = ["station_id", "ts"]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_fold_labels(input_dir: str) -> pd.DataFrame:
    return run_sql(FOLD_LABELS_SQL, input_dir).to_pandas()


def rmse(errors: pd.Series) -> float:
    """Return the root mean squared error, ignoring missing values."""
    return float(np.sqrt((errors**2).mean()))


def assert_predictions_cover_splits(
    result: pd.DataFrame, labels: pd.DataFrame, *splits: str
) -> None:
    """Assert one finite, correctly labeled prediction for exactly the rows in the given splits."""
    common_columns = [name for name in labels.columns if name in result.columns]
    actual, expected = (
        df[common_columns].sort_values(KEY, ignore_index=True)
        for df in (result, labels[labels.split.isin(splits)])
    )
    pd.testing.assert_frame_equal(actual, expected)
    assert np.isfinite(result.prediction).all()


def assert_recursive_lags(result: pd.DataFrame, input_dir: str) -> None:
    """Assert that the 1-3 hour lags use earlier predictions from the same day where available.

    Otherwise they must fall back to the stored lag value, or to -1 if that is missing too.
    """
    df = result.merge(run_sql(ROW_LAGS_SQL, input_dir).to_pandas(), on=KEY)
    for k in (1, 2, 3):
        shifted_df = df[df.ts.dt.hour < 24 - k]
        shifted_df = shifted_df.assign(
            ts=shifted_df.ts + pd.Timedelta(hours=k), fed=shifted_df.prediction
        )
        predicted_lag = df.merge(shifted_df[[*KEY, "fed"]], on=KEY, how="left").fed
        assert df[f"lag_{k}"].equals(
            predicted_lag.fillna(df[f"bikes_available_{k}hour_lag"]).fillna(-1)
        )

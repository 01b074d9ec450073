"""Default dates and constants for the forecast. Jobs accept them as parameters."""

from datetime import date

from dockcast.operators.folds import FoldPlan

# Twelve monthly folds, each with eleven training months, one validation month and one test month.
FOLD_PLAN = FoldPlan(first_test_month=date(2014, 9, 1))
LAST_FOLD = FOLD_PLAN.folds()[-1]

# Single-cutoff jobs look back from the end of the last fold's training period, 2015-07-01.
CUTOFF = LAST_FOLD.valid_start

# Lookback windows for profiles, in days: 13 and 26 weeks.
QUARTER_DAYS = 91
HALF_YEAR_DAYS = 182

# A station is near empty or near full when within this many bikes of zero or of its capacity.
DOCK_MARGIN = 3

# Lags in hours: the three before a reading, and the three around the same time on the previous day.
SHORT_LAGS = (1, 2, 3)
DAY_LAGS = (23, 24, 25)

# Fraction of short lags replaced by the opening count when training for recursive forecasting.
LAG_DROPOUT_RATE = 0.2

# Rows in the actual vs. predicted chart: ten days of 23 forecast hours.
TRACE_ROWS = 230

"""Forward fills and lags for time series of any length.

A window over an entire series would run in a single task, so windows are partitioned by series and
month. State that crosses month boundaries, such as the last non-null value, comes from a summary
with one row per series and month. The summary is joined on the window's partition keys, so the
rows are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockcast.functions.measures import earliest_non_null, latest_non_null
from dockcast.operators.partitions import required_partitions


@dataclass(frozen=True)
class SeriesSpec:
    """The names of the key, timestamp, day and month columns of a time series.

    These columns must not be null, and a series has at most one row per timestamp.
    """

    key: str
    time: str
    day: str
    month: str

    @property
    def block(self) -> list[str]:
        """The window partition keys. Month comes first so saved results can be pruned by time."""
        return [self.month, self.key]

    def gather(self, df: DataFrame, n_rows: int = 0) -> DataFrame:
        """Repartition by month and series key so that later windows need no shuffle.

        This is most effective while rows are still packed. Adaptive execution would underestimate
        the work and coalesce their partitions, so the partition count is fixed unless it exceeds
        the core count. If `n_rows`, the estimated unpacked row count, is given, the partition
        count scales with it.
        """
        spark = df.sparkSession
        if n_required := required_partitions(spark, n_rows):
            return df.repartition(n_required, *self.block)
        initial_partitions = spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        n_partitions = int(
            initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
        )
        if n_partitions <= spark.sparkContext.defaultParallelism:
            return df.repartition(n_partitions, *self.block)
        return df.repartition(*self.block)

    def within_month(self) -> WindowSpec:
        """Return a time-ordered window per series and month. Daily windows can reuse its sort."""
        return Window.partitionBy(*self.block).orderBy(self.day, self.time)

    def earlier_months(self, n: int | None = None) -> WindowSpec:
        """Return a window over a series' previous `n` monthly summary rows, or all previous rows."""
        window = Window.partitionBy(self.key).orderBy(self.month)
        return window.rowsBetween(Window.unboundedPreceding if n is None else -n, -1)

    def known_in_month(self, value_col: str, lag: int = 0) -> Column:
        """Return the latest non-null value at least `lag` rows earlier within the same month."""
        window = self.within_month().rowsBetween(Window.unboundedPreceding, -lag)
        return F.last(value_col, ignorenulls=True).over(window)

    def first_of_day(self, value_col: str) -> Column:
        """Return the first non-null value of the row's day, even for rows that precede it."""
        day_window = Window.partitionBy(*self.block, self.day).orderBy(self.time)
        full_day_window = day_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.first(value_col, ignorenulls=True).over(full_day_window)

    def join_monthly(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Join a monthly summary, which must have a row for every series and month in `df`.

        After a window, the rows are already partitioned and sorted for a sort-merge join.
        """
        return df.join(summary_df.hint("merge"), self.block)

    def fill_forward(self, df: DataFrame, *columns: str) -> DataFrame:
        """Forward-fill each column with its latest non-null value, with no lookback limit."""
        carryover_cols = {name: f"_carried_{name}" for name in columns}
        month_end_df = df.groupBy(*self.block).agg(
            *(
                latest_non_null(F.col(name), F.col(self.time)).alias(name)
                for name in columns
            )
        )
        summary_df = month_end_df.withColumns(
            {
                carryover_cols[name]: F.last(name, True).over(self.earlier_months())
                for name in columns
            }
        ).drop(*columns)
        return (
            df.withColumns({name: self.known_in_month(name) for name in columns})
            .transform(self.join_monthly, summary_df)
            .withColumns(
                {name: F.coalesce(name, carryover_cols[name]) for name in columns}
            )
            .select(*df.columns)
        )

    def monthly_values(
        self, df: DataFrame, order_col: str, values: Column
    ) -> DataFrame:
        """Concatenate the `values` arrays in time order into one array per series and month."""
        sorted_chunks = F.sort_array(
            F.collect_list(F.struct(order_col, values.alias("values")))
        )
        return df.groupBy(*self.block).agg(
            F.flatten(sorted_chunks["values"]).alias("values")
        )

    def fill_and_lag(
        self,
        df: DataFrame,
        value_col: str,
        lags: Mapping[str, int],
        *,
        back_fill: bool,
        months: DataFrame | None = None,
    ) -> DataFrame:
        """Forward-fill `value_col` and add one column per lag, shifted by that many rows.

        Lags that point before the first non-null value are null. With `back_fill`, they take the
        next non-null value in the lag column instead. That is always the series' first non-null
        value, and it exists only if at least `lag` rows follow that value.

        Pass `months` if the `monthly_values` of `df` are available from a cheaper source.
        """
        if months is None:
            months = self.monthly_values(df, self.time, F.array(value_col))
        windowed_df = df.withColumns(
            {
                value_col: self.known_in_month(value_col),
                **{
                    name: self.known_in_month(value_col, lag)
                    for name, lag in lags.items()
                },
                "_row": F.row_number().over(self.within_month()),
            }
        )

        def resolve_lag(name: str, lag: int) -> Column:
            row_number = F.col("_row")
            lagged = F.when(row_number > lag, F.coalesce(name, "_carried")).otherwise(
                F.try_element_at("_preceding", row_number - lag - 1)
            )
            if not back_fill:
                return lagged
            return F.coalesce(lagged, F.when(F.col("_n_filled") > lag, F.col("_first")))

        return (
            self.join_monthly(
                windowed_df, self._lag_summary(months, max(lags.values()))
            )
            .withColumns({name: resolve_lag(name, lag) for name, lag in lags.items()})
            .withColumn(value_col, F.coalesce(value_col, "_carried"))
            .select(*df.columns, *lags)
        )

    def _lag_summary(self, months: DataFrame, max_lag: int) -> DataFrame:
        """Summarize the raw values per series and month for lags that cross month boundaries.

        `_carried` is the last non-null value before the month. `_preceding` holds filled values
        from earlier months, of which the last `max_lag` are consecutive. `_first` is the first
        non-null value of the whole series, and `_n_filled` is the row count from that value onward.
        """
        values, n_rows = F.col("values"), F.size("values")

        def filled_value_at(position: Column) -> Column:
            last_non_null = F.try_element_at(
                F.array_compact(F.slice(values, 1, position)), F.lit(-1)
            )
            return F.coalesce(F.element_at(values, position), last_non_null)

        first_non_null = F.coalesce(values[0], F.get(F.array_compact(values), 0))
        tail_positions = F.sequence(F.greatest(n_rows - max_lag + 1, F.lit(1)), n_rows)
        months = months.withColumns(
            {
                "n_rows": n_rows,
                "n_known": F.zeroifnull(
                    n_rows - F.array_position(values, first_non_null) + 1
                ),
                "first": first_non_null,
                "last": filled_value_at(n_rows),
                "tail": F.transform(tail_positions, filled_value_at),
            }
        )
        months = months.withColumn(
            "_carried", F.last("last", True).over(self.earlier_months())
        )
        filled_tail = F.transform("tail", lambda x: F.coalesce(x, F.col("_carried")))
        n_filled = F.when(F.col("_carried").isNull(), F.col("n_known")).otherwise(
            F.col("n_rows")
        )
        series_window = Window.partitionBy(self.key)
        return months.select(
            *self.block,
            "_carried",
            F.flatten(
                F.collect_list(filled_tail).over(self.earlier_months(max_lag))
            ).alias("_preceding"),
            earliest_non_null(F.col("first"), F.col(self.month))
            .over(series_window)
            .alias("_first"),
            F.sum(n_filled).over(series_window).alias("_n_filled"),
        )

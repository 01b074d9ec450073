"""Statistics of numeric columns and transformations based on them. Missing values are nulls."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.operators.ordering import with_running_total


def count_nulls(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Return the row count and each column's null count, computed in a single pass."""
    n_rows, *non_null_counts = df.agg(
        F.count("*"), *(F.count(name) for name in columns)
    ).first()
    return n_rows, {
        name: n_rows - n_non_null for name, n_non_null in zip(columns, non_null_counts)
    }


def standardize(df: DataFrame, columns: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Add a z-score for each column, using the population standard deviation.

    Nulls stay null. A constant column becomes 0; it is detected by comparing its min and max,
    because rounding error can leave its standard deviation slightly above zero.
    """
    stat_exprs = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name)).alias(name)
        for name in columns
    )
    scaled_cols = {}
    for name, (mean, stddev, has_variance) in zip(columns, df.agg(*stat_exprs).first()):
        value = F.col(name)
        if has_variance and stddev:
            scaled_cols[prefix + name] = (value - mean) / stddev
        else:
            scaled_cols[prefix + name] = F.when(value.isNotNull(), 0.0)
    return df.withColumns(scaled_cols)


def principal_components(
    df: DataFrame, columns: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Standardize `columns` and add each row's principal component scores.

    Nulls are imputed with the column mean. Rows stay on the executors; the driver decomposes only
    the correlation matrix. Each component's sign is chosen so that its largest absolute loading is
    positive. Components beyond the number of non-constant columns are 0.
    """
    mean_exprs = (F.when(F.min(name) < F.max(name), F.avg(name)) for name in columns)
    means = dict(zip(columns, df.agg(*mean_exprs).first()))
    imputed_cols = {
        f"_{name}": F.coalesce(F.col(name).cast("double"), F.lit(mean))
        for name, mean in means.items()
        if mean is not None
    }
    projections = dict.fromkeys(output_cols, F.lit(0.0))
    if not imputed_cols:
        return df.withColumns(projections)
    scaled_df = standardize(df.withColumns(imputed_cols), list(imputed_cols), "_z")
    z_scores = [F.col(f"_z{name}") for name in imputed_cols]
    vectors_df = scaled_df.select(array_to_vector(F.array(*z_scores)).alias("scores"))
    corr_matrix = Correlation.corr(vectors_df, "scores").first()[0].toArray()
    for output_col, eigenvector in zip(
        output_cols, np.linalg.eigh(corr_matrix).eigenvectors.T[::-1]
    ):
        loadings = (
            eigenvector * np.sign(eigenvector[np.argmax(np.abs(eigenvector))])
        ).tolist()
        projections[output_col] = sum(
            z_score * loading for z_score, loading in zip(z_scores, loadings)
        )
    return scaled_df.withColumns(projections).select(*df.columns, *output_cols)


def quantile_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int, weight: Column | None = None
) -> DataFrame:
    """Compute the exact inner edges of `n_bins` equal-frequency bins for each non-empty column.

    Returns `feature`, `edge_no` (1-based), `edge` and `n_values`. Edge k is the value of rank
    `ceil(k * n_values / n_bins)`. Only distinct values are shuffled and sorted. For pre-aggregated
    input, `weight` is the number of original rows that each row represents.
    """
    weighted_df = df.select(
        *(F.col(name).cast("double") for name in columns),
        (F.lit(1) if weight is None else weight).alias("_weight"),
    )
    value_counts = (
        weighted_df.unpivot("_weight", list(columns), "feature", "edge")
        .filter(F.col("edge").isNotNull())
        .groupBy("feature", "edge")
        .agg(F.sum("_weight").alias("n"))
    )
    first_edge = F.expr(f"(running_total - n) * {n_bins} div group_total + 1")
    last_edge = F.expr(f"least(running_total * {n_bins} div group_total, {n_bins - 1})")
    return (
        with_running_total(value_counts, "feature", ["edge"], F.col("n"))
        .withColumn(
            "edge_no",
            F.explode(
                F.when(first_edge <= last_edge, F.sequence(first_edge, last_edge))
            ),
        )
        .select(
            "feature",
            F.col("edge_no").cast("int"),
            "edge",
            F.col("group_total").alias("n_values"),
        )
    )

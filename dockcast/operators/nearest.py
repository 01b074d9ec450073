"""Exact 2D nearest-neighbour search that scales to any number of points and sites."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.measures import planar_distance
from dockcast.operators.joins import lookup_join
from dockcast.workspace import materialize

# The finest grid has 2**30 cells per axis. Each refinement splits a cell into 4 x 4 subcells.
_GRID_BITS = 30
_BITS_PER_STEP = 2
_CELL_KEYS = ["cell_x", "cell_y"]


def nearest_site(
    points: DataFrame, sites: DataFrame, max_candidates: int = 256
) -> DataFrame:
    """Find the nearest site to each point and return `point_id`, `site_id` and `distance`.

    Both inputs are (id, x, y) rows. Ties are broken by the lowest site id. Rows without finite
    coordinates are ignored, and there is no maximum distance. Up to `max_candidates` sites are
    inlined in the query plan, which avoids shuffling the points. Larger sets are pruned on a grid
    until each point has about that many candidates.
    """
    points = _filter_finite_coordinates(points, "point_id", "x", "y")
    sites = _filter_finite_coordinates(sites, "site_id", "site_x", "site_y")
    site_rows = sites.take(max_candidates + 1)
    if len(site_rows) <= max_candidates:
        sites_json = F.lit(json.dumps([site.asDict() for site in site_rows]))
        all_sites = F.from_json(sites_json, f"array<{sites.schema.simpleString()}>")
        nearest = F.array_min(F.transform(all_sites, _candidate_struct))
        nearest_df = points.filter(F.lit(bool(site_rows))).select(
            "point_id", nearest.alias("best")
        )
    else:
        nearest = F.min(_candidate_struct(F.struct(*sites.columns)))
        pairs_df = _find_candidate_pairs(points, sites, max_candidates)
        nearest_df = pairs_df.groupBy("point_id").agg(nearest.alias("best"))
    return nearest_df.select("point_id", "best.site_id", "best.distance")


def _filter_finite_coordinates(df: DataFrame, id_col: str, x: str, y: str) -> DataFrame:
    return df.toDF(id_col, x, y).filter(
        (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))
    )


def _candidate_struct(site: Column) -> Column:
    """Build a (distance, site_id) struct that sorts the site nearest to the row's point first."""
    distance = planar_distance(
        (F.col("x"), F.col("y")), (site["site_x"], site["site_y"])
    )
    return F.struct(distance.alias("distance"), site["site_id"].alias("site_id"))


def _find_candidate_pairs(
    points: DataFrame, sites: DataFrame, max_candidates: int
) -> DataFrame:
    """Pair each point with the sites that could be nearest to any location in its grid cell.

    The search starts with one cell that covers all points and has every site as a candidate. Each
    iteration subdivides the occupied cells. A site is pruned from a cell if its minimum distance to
    the cell exceeds another site's maximum distance, since it cannot be nearest anywhere inside.
    """
    bbox = points.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    min_x, min_y, max_x, max_y = (bound or 0.0 for bound in bbox)
    span = max(max_x - min_x, max_y - min_y) or 1.0
    origin = {"x": min_x, "y": min_y}
    rounding_tolerance = 1e-12 * (span + abs(min_x) + abs(min_y))

    def assign_cells(bits: int) -> DataFrame:
        cell_cols = {}
        for axis, axis_min in origin.items():
            finest_index = F.floor((F.col(axis) - axis_min) / span * 2**_GRID_BITS)
            finest_index = F.least(finest_index, F.lit(2**_GRID_BITS - 1))
            cell_cols[f"cell_{axis}"] = F.shiftright(finest_index, _GRID_BITS - bits)
        return points.withColumns(cell_cols)

    distinct_sites = sites.groupBy("site_x", "site_y").agg(
        F.min("site_id").alias("site_id")
    )
    candidates = distinct_sites.withColumns(
        dict.fromkeys(_CELL_KEYS, F.lit(0).cast("bigint"))
    )
    for bits in range(_BITS_PER_STEP, _GRID_BITS + 1, _BITS_PER_STEP):
        occupied_cells = (
            assign_cells(bits)
            .select(*_CELL_KEYS, F.lit(True).alias("occupied"))
            .distinct()
        )
        subcell_candidates = lookup_join(
            _split_cells(candidates), occupied_cells, _CELL_KEYS
        ).filter("occupied")
        min_distance, max_distance = _cell_distance_bounds(origin, span / 2**bits)
        bounds_df = subcell_candidates.groupBy(*_CELL_KEYS).agg(
            F.min(max_distance).alias("bound")
        )
        pruned_df = lookup_join(
            subcell_candidates, materialize(bounds_df, "cell-bounds"), _CELL_KEYS
        ).filter(min_distance <= F.col("bound") * (1 + 1e-12) + rounding_tolerance)
        candidates = materialize(pruned_df.select(*candidates.columns), "cell-sites")
        if (
            candidates.groupBy(*_CELL_KEYS)
            .count()
            .filter(F.col("count") > max_candidates)
            .isEmpty()
        ):
            break
    return lookup_join(assign_cells(bits), candidates, _CELL_KEYS)


def _split_cells(candidates: DataFrame) -> DataFrame:
    n_splits = 2**_BITS_PER_STEP
    for key in _CELL_KEYS:
        start = F.col(key) * n_splits
        candidates = candidates.withColumn(
            key, F.explode(F.sequence(start, start + n_splits - 1))
        )
    return candidates


def _cell_distance_bounds(
    origin: dict[str, float], cell_size: float
) -> tuple[Column, Column]:
    """Return the minimum and maximum distance from the row's site to its grid cell."""
    centre_offsets = [
        F.abs(
            F.col(f"site_{axis}")
            - (axis_min + (F.col(f"cell_{axis}") + 0.5) * cell_size)
        )
        for axis, axis_min in origin.items()
    ]
    min_distance = F.hypot(
        *(F.greatest(offset - cell_size / 2, F.lit(0.0)) for offset in centre_offsets)
    )
    max_distance = F.hypot(*(offset + cell_size / 2 for offset in centre_offsets))
    return min_distance, max_distance

"""Random and best-case rating MSE baselines, computed without a cross join of all places.

The random baseline is derived from the rating means and variances. The best-case baseline uses an
exact nearest-neighbor search: places are partitioned into cells of bounded size, the nearest
neighbor in a place's own cell sets its search radius, and only cells whose bounding box intersects
that radius are searched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.scoring import (
    SCORE_TOLERANCE,
    all_finite,
    format_per_aspect,
    rating_mse,
)
from reviewrank.operators.joins import lookup_join, skew_join, repartition_if_small
from reviewrank.operators.ordering import top_k
from reviewrank.schemas import ASPECTS
from reviewrank.session import get_limit
from reviewrank.sources.scratch import stage, stage_and_count, stage_and_aggregate

# Cells are split at their quartiles, so each level adds two bits to the cell id.
_MAX_LEVELS = 30


def compute_rating_baselines(means: DataFrame) -> DataFrame:
    """Return ``(offering_id, random_mse, best_id, best_mse)`` over places with no null means.

    If any mean is infinite, every ``random_mse`` is infinite, or NaN where infinities cancel.
    """
    places, stats = stage_and_aggregate(
        means.select("offering_id", *ASPECTS).dropna(),
        "count(*) AS n",
        f"count_if(NOT {all_finite()}) AS n_unbounded",
        f"({' + '.join(format_per_aspect('var_pop({0})'))}) / {len(ASPECTS)} AS variance",
        *format_per_aspect("avg({0}) AS mean_{0}"),
        *format_per_aspect("count_if({0} = double('inf')) AS n_high_{0}"),
        *format_per_aspect("count_if({0} = -double('inf')) AS n_low_{0}"),
        f"count_if({' OR '.join(format_per_aspect('isnan({0})'))}) AS n_nan",
    )
    stat_columns = {
        name: F.lit(value).cast("double") for name, value in stats.asDict().items()
    }
    infinities_cancel = format_per_aspect(
        "(abs({0}) = double('inf') AND if({0} > 0, n_high_{0}, n_low_{0}) > 1)"
    )
    random_mse = f"""
        CASE WHEN n_nan > 0 OR {" OR ".join(infinities_cancel)} THEN double('nan')
             WHEN n_unbounded > 0 THEN double('inf')
             ELSE try_divide(n * ({rating_mse("{0}", "mean_{0}")} + variance), n - 1) END"""
    return (
        find_nearest_places(places)
        .withColumns(stat_columns)
        .selectExpr("offering_id", f"{random_mse} AS random_mse", "best_id", "best_mse")
    )


def find_nearest_places(places: DataFrame) -> DataFrame:
    """Add ``best_id`` and ``best_mse`` to a staged table of means, breaking ties by lowest id."""
    # Among places with identical means, only the two lowest ids can be a nearest neighbor.
    # The remaining duplicates reuse the result of the second.
    duplicate_rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(ASPECTS)} ORDER BY offering_id)"
    )
    points = places.withColumn("copy", duplicate_rank).filter("copy <= 2")
    points, levels = _split_into_cells(
        points.withColumnRenamed("offering_id", "point_id")
    )

    # A point with no neighbor in its own cell gets an infinite search radius.
    radius = (
        f"min(if(other_id = point_id, double('inf'), mse)) + {SCORE_TOLERANCE} AS reach"
    )
    probe_columns = ["point_id", "copy", *ASPECTS]
    probes = (
        _join_cell_points(repartition_if_small(points, "point_id"), points)
        .groupBy(*probe_columns)
        .agg(F.expr(radius))
    )
    probes = probes.withColumn("cell", F.expr("0L"))
    box_distance = rating_mse("{0}", "least(greatest({0}, low_{0}), high_{0})")
    for cells in levels:
        child_cells = probes.withColumn(
            "cell", F.expr("explode(sequence(cell * 4, cell * 4 + 3))")
        )
        boxes = lookup_join(child_cells, cells, "cell", bound=cells, load="n")
        probes = boxes.filter(f"{box_distance} <= reach").select(
            *probe_columns, "reach", "cell"
        )

    pairs = _join_cell_points(repartition_if_small(stage(probes), "point_id"), points)
    candidates = pairs.filter("other_id != point_id AND mse <= reach")
    nearest = top_k(candidates, ["point_id"], 1, "-mse", "other_id")
    return (
        skew_join(places, nearest, ASPECTS, bound=points)
        .filter("offering_id = point_id OR (copy = 2 AND offering_id > point_id)")
        .selectExpr(*places.columns, "other_id AS best_id", "mse AS best_mse")
    )


def _split_into_cells(points: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Repeatedly split oversized cells at the quartiles of their highest-variance axis.

    Returns the points with their cell ids, and the bounding boxes for each level.
    """
    max_cell_size = get_limit(points.sparkSession, "cellPlaces")
    points, n_points = stage_and_count(points.withColumn("cell", F.expr("0L")))
    if n_points <= max_cell_size:
        return points, []
    agg_exprs = (
        "count(*) AS n",
        *format_per_aspect("min({0}) AS low_{0}"),
        *format_per_aspect("max({0}) AS high_{0}"),
        f"{_build_aspect_array_sql('var_pop({0})')} AS variances",
        f"{_build_aspect_array_sql('percentile_approx({0}, array(0.25, 0.5, 0.75), 100)')} AS cuts",
    )
    split_axis = F.expr("int(array_position(variances, array_max(variances))) - 1")
    # Always assign the maximum value to the last child cell, so that skewed cells still split.
    exceeds_cut = f"cut -> {_build_aspect_array_sql('{0}')}[axis] > cut OR {_build_aspect_array_sql('{0} = high_{0}')}[axis]"
    child_cell = F.expr(
        f"cell * 4 + if(n > {max_cell_size}, size(filter(cuts[axis], {exceeds_cut})), 0)"
    )
    levels = []
    while True:
        cells = points.groupBy("cell").agg(*map(F.expr, agg_exprs))
        cells, sizes = stage_and_aggregate(cells, "max(n) AS largest")
        levels.append(cells)
        if sizes.largest <= max_cell_size or len(levels) > _MAX_LEVELS:
            return points, levels[1:]
        joined = lookup_join(points, cells, "cell", bound=cells, load="n").withColumn(
            "axis", split_axis
        )
        points = stage(joined.withColumn("cell", child_cell).select(*points.columns))


def _join_cell_points(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Join each probe to the points in its ``cell``, adding ``other_id`` and ``mse``.

    The join fan-out is bounded by the cell size.
    """
    neighbors = points.selectExpr(
        "cell", "point_id AS other_id", *format_per_aspect("{0} AS other_{0}")
    )
    pairs = lookup_join(probes, neighbors, "cell", bound=points)
    return pairs.withColumn("mse", F.expr(rating_mse("{0}", "other_{0}")))


def _build_aspect_array_sql(template: str) -> str:
    return f"array({', '.join(format_per_aspect(template))})"

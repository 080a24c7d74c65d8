"""Grid-based spatial joins between ``places`` (column ``place``) and ``sites`` (column ``site``).

Both columns hold points from ``functions.geo.to_point``. Every join is an equi-join on grid cells.
"""

import math
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.functions.geo import AXES, EARTH_RADIUS_KM, arc_km, chord_km
from starloom.operators.fan_out import fan_out_join
from starloom.operators.joins import skew_join

# Cell sizes for the nearest-neighbour search. Eight cells of the coarsest size cover the globe.
_SEARCH_CELLS_KM = (8192, 1024, 128, 16)
_TOLERANCE_KM = 1e-6
_SITES_PER_SALT = 64


def _cell(point_column: str, cell_size_km: float, offset: str | None = None) -> Column:
    indices = (
        f"floor({point_column}.{axis} / {cell_size_km}D)"
        + (f" + {offset}.{axis}" if offset else "")
        for axis in AXES
    )
    return expr(f"array({', '.join(indices)})")


def join_within_distance(
    places: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return all place-site pairs at most ``radius_km`` apart, with their straight-line distance as ``chord``.

    Each place is compared only with sites in the same or an adjacent cell.
    """
    max_chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    cell_size_km = max_chord_km + _TOLERANCE_KM
    offsets_sql = ", ".join(
        f"struct({x} AS x, {y} AS y, {z} AS z)"
        for x, y, z in product((-1, 0, 1), repeat=3)
    )
    # Repartition the places evenly, because cost depends on the number of matches rather than on input size.
    repartitioned = places.repartition(
        places.sparkSession.sparkContext.defaultParallelism, "place"
    )
    probes = repartitioned.withColumn("_shift", expr(f"explode(array({offsets_sql}))"))
    neighbours = fan_out_join(
        probes.withColumn("_cell", _cell("place", cell_size_km, "_shift")),
        sites.withColumn("_cell", _cell("site", cell_size_km)),
        "_cell",
        rows_per_salt=_SITES_PER_SALT,
    )
    with_distance = neighbours.drop("_shift", "_cell").withColumn(
        "chord", chord_km("place", "site")
    )
    return with_distance.where(col("chord") <= max_chord_km)


def nearest_distance(places: DataFrame, sites: DataFrame, key: str) -> DataFrame:
    """Return the exact distance to the nearest site as ``nearest_km`` for each place ``key``, with no radius limit.

    The search runs from coarse cells to fine ones. At each level it prunes the cells whose lower
    distance bound exceeds the smallest upper bound for that place.
    """
    octants_sql = ", ".join(
        f"array({x}L, {y}L, {z}L)" for x, y, z in product((-1, 0), repeat=3)
    )
    candidates = places.select(
        key, "place", expr(f"explode(array({octants_sql})) AS cell")
    )
    for coarse_km, fine_km in pairwise(_SEARCH_CELLS_KM):
        upper_bound = F.min(expr("to_middle + spread")).over(Window.partitionBy(key))
        candidates = (
            skew_join(
                candidates, _summarize_site_cells(sites, coarse_km, fine_km), "cell"
            )
            .withColumn("to_middle", chord_km("place", "middle"))
            .withColumn("sure_within", upper_bound + _TOLERANCE_KM)
            .where("to_middle - spread <= sure_within")
            .select(key, "place", col("fine_cell").alias("cell"))
        )
    pairs = skew_join(
        candidates,
        sites.select("site", _cell("site", _SEARCH_CELLS_KM[-1]).alias("cell")),
        "cell",
    )
    return pairs.groupBy(key).agg(
        arc_km(F.min(chord_km("place", "site"))).alias("nearest_km")
    )


def _summarize_site_cells(sites: DataFrame, coarse_km: int, fine_km: int) -> DataFrame:
    """Return each non-empty fine cell, its coarse ``cell`` and its sites' bounding sphere (``middle``, ``spread``)."""
    center_sql = ", ".join(
        f"(min(site.{axis}) + max(site.{axis})) / 2 AS {axis}" for axis in AXES
    )
    squared_diagonal_sql = " + ".join(
        f"pow(max(site.{axis}) - min(site.{axis}), 2)" for axis in AXES
    )
    return sites.groupBy(
        _cell("site", coarse_km).alias("cell"),
        _cell("site", fine_km).alias("fine_cell"),
    ).agg(
        expr(f"struct({center_sql}) AS middle"),
        expr(f"sqrt({squared_diagonal_sql}) / 2 AS spread"),
    )

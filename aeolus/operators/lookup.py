"""Coordinate and name lookups against small dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.functions.columns import round_half_away

UNKNOWN_REGION = "Unknown"

EARTH_RADIUS_KM = 6371.0

#: Most cells that every point can be compared with.
MOST_CELLS = 10_000


def region_cells(grid: DataFrame) -> DataFrame:
    """The grid keyed by coordinates, one cell per pair (lowest cell id wins)."""
    return (grid
            .groupBy(F.col("latitude").alias("_cell_lat"), F.col("longitude").alias("_cell_lon"))
            .agg(F.min_by(F.struct("region", "sub_region"), F.col("cell_id")).alias("_cell")))


def assign_region(df: DataFrame, grid: DataFrame, latitude: str = "latitude",
                  longitude: str = "longitude", digits: int = 4,
                  default: str = UNKNOWN_REGION, region: str = "region",
                  sub_region: str = "sub_region") -> DataFrame:
    """Append the region and sub-region of the grid cell a row falls in.

    Both coordinates are rounded half away from zero to ``digits`` places and
    must equal a cell's. Unmatched rows, and rows with a null coordinate, get
    ``default`` and a null sub-region. The row count never changes: the
    lookup is made unique on its key before a left join.
    """
    cells = region_cells(grid)
    keyed = df.withColumns({
        "_lat_key": round_half_away(latitude, digits),
        "_lon_key": round_half_away(longitude, digits),
    })
    joined = keyed.join(
        cells,
        (keyed["_lat_key"] == cells["_cell_lat"]) & (keyed["_lon_key"] == cells["_cell_lon"]),
        "left",
    )
    return (joined
            .withColumn(region, F.coalesce(F.col("_cell.region"), F.lit(default)))
            .withColumn(sub_region, F.col("_cell.sub_region"))
            .drop("_lat_key", "_lon_key", "_cell_lat", "_cell_lon", "_cell"))


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Length of the shortest way along the surface of a sphere, from coordinates in degrees."""
    across = F.sin(F.radians(other_latitude - latitude) / 2)
    along = F.sin(F.radians(other_longitude - longitude) / 2)
    part = across * across + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def nearest_region(points: DataFrame, grid: DataFrame, max_km: float) -> DataFrame:
    """Append ``region``, ``sub_region`` and ``distance_km`` of the grid cell nearest to each point.

    Of equally near cells the one with the smallest id counts. Region and sub-region are
    null beyond ``max_km``. The grid is a lookup table that goes to every task; it may
    have at most MOST_CELLS cells, and those without coordinates are left out.
    """
    usable = grid.where("latitude is not null and longitude is not null")
    if (cells := usable.count()) > MOST_CELLS:
        raise ValueError(f"{cells} cells are too many to compare every point with")
    lookup = usable.agg(F.collect_list(F.struct("cell_id", "latitude", "longitude", "region", "sub_region")))
    compared = F.transform("_cells", lambda cell: F.struct(
        distance_km(F.col("latitude"), F.col("longitude"), cell["latitude"], cell["longitude"]).alias("km"),
        cell["cell_id"].alias("cell_id"), cell["region"].alias("region"), cell["sub_region"].alias("sub_region")))
    near = F.col("_nearest.km") <= max_km
    return (points.withColumn("_cells", lookup.scalar()).withColumn("_nearest", F.array_min(compared))
            .withColumn("region", F.when(near, F.col("_nearest.region")))
            .withColumn("sub_region", F.when(near, F.col("_nearest.sub_region")))
            .withColumn("distance_km", F.col("_nearest.km")).drop("_cells", "_nearest"))

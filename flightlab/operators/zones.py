"""Which zone polygon contains a point, as an equi-join on grid cells.

Spark has no spatial join.  The even-odd rule counts the edges that a ray from the point to the
east meets.  ``boundary_index`` cuts every ring into its edges and files each under the grid cells
that it passes, so a point meets only the edges of its own cell.  The edges further east matter
through the latitudes of their ends alone, and where two of them join, their ends cancel out; the
few ends that remain are filed as turns.  A cell well inside a polygon thus holds one turn, a
cell outside none, and every row of the index has the same small size, however detailed a ring is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.session import cut_lineage, sized_broadcast


def boundary_index(polygons: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Edges and turns of closed rings by grid cell: shape, zone, cx, cy, a_lng, a_lat, b_lng, b_lat.

    A turn has no ``a`` and only the latitude of ``b``, infinite if it lies north of the cell.
    Repeated polygons count once; edges with a missing coordinate are ignored.
    """
    def cell(degrees: Column) -> Column:
        return F.floor(degrees / float(cell_degrees)).cast("long")

    def cells(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(first, last))

    def odd(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy("shape", "zone", "cy", "lat", *keys).count().where("count % 2 = 1").drop("count")

    size = F.greatest(F.size("ring") - 1, F.lit(0))
    edges = F.zip_with(F.slice("ring", 1, size), F.slice("ring", 2, size), lambda a, b: F.struct(
        a["lng"].alias("a_lng"), a["lat"].alias("a_lat"), b["lng"].alias("b_lng"), b["lat"].alias("b_lat")))
    # What is read from a whole ring is computed before its edges become rows, so once per ring.
    shapes = polygons.select("zone", "ring").distinct().select(
        F.xxhash64("zone", "ring").alias("shape"), "zone", edges.alias("edges"),
        cell(F.array_min(F.transform("ring", lambda p: p["lng"]))).alias("west"))
    edges = (shapes.select("shape", "zone", "west", F.inline("edges"))
             .where("a_lat != b_lat and a_lng is not null and b_lng is not null")
             .withColumns({"first": cell(F.least("a_lng", "b_lng")), "last": cell(F.greatest("a_lng", "b_lng")),
                           "cy": cells(cell(F.least("a_lat", "b_lat")), cell(F.greatest("a_lat", "b_lat")))}))
    passing = edges.withColumn("cx", cells(F.col("first"), F.col("last")))
    north = F.when(cell(F.col("lat")) > F.col("cy"), F.lit(float("inf"))).when(cell(F.col("lat")) == F.col("cy"), F.col("lat"))
    ends = (edges.where("first > west").withColumn("lat", F.explode(F.array("a_lat", "b_lat")))
            .withColumn("lat", north).where("lat is not null"))
    turns = odd(ends, "west", "first").withColumn("cx", cells(F.col("west"), F.col("first") - 1))
    columns = ["shape", "zone", "cx", "cy", "a_lng", "a_lat", "b_lng", "b_lat"]
    return passing.select(columns).unionByName(odd(turns, "cx").withColumnRenamed("lat", "b_lat"), allowMissingColumns=True)


def zones_of_points(points: DataFrame, polygons: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """(longitude, latitude) -> zone of the containing polygon, lowest name on overlap, NULL if none.

    ``points`` must hold distinct non-NULL (longitude, latitude) pairs.
    """
    index = sized_broadcast(cut_lineage(boundary_index(polygons, cell_degrees)))
    lng, lat = F.col("longitude"), F.col("latitude")
    located = points.withColumns({"cx": F.floor(lng / float(cell_degrees)).cast("long"),
                                  "cy": F.floor(lat / float(cell_degrees)).cast("long")})
    meeting = (F.col("b_lng") - F.col("a_lng")) * (lat - F.col("a_lat")) / (F.col("b_lat") - F.col("a_lat")) + F.col("a_lng")
    met = F.when(F.col("a_lat").isNull(), F.col("b_lat") > lat).otherwise(
        ((F.col("a_lat") > lat) != (F.col("b_lat") > lat)) & (lng < meeting))
    inside = (located.join(index, ["cx", "cy"]).groupBy("longitude", "latitude", "shape", "zone")
              .agg(F.count_if(met).alias("met")).where("met % 2 = 1"))
    return points.join(inside.groupBy("longitude", "latitude").agg(F.min("zone").alias("zone")), ["longitude", "latitude"], "left")

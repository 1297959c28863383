"""Nearest-country lookup: a left spatial join from points to boundary shapes.

For each point, the nearest shape within ``cap_m`` metres of planar distance in
Web Mercator wins. A point inside or on a shape's rings (even-odd rule over all
its rings, each ring treated as closed) is at distance 0; otherwise the
distance is the least distance to any ring edge. Ties go to the smaller
country, then continent. There is no wrap at the antimeridian.

How it runs on Spark
--------------------
The boundary set is small and of fixed size, so it is turned into a grid index:
the plane is cut into square cells, and each cell holds the shapes whose
bounding box, widened by the cap, touches it, each with only the edges that
can matter for a point in that cell (edges a horizontal ray from the cell can
cross, and edges within the cap of the cell). Points are then equi-joined to
the index on their cell. The index is broadcast when its measured size is
under a limit, so the large event side is never shuffled; above the limit the
join falls back to a shuffle join on the cell, which adaptive execution splits
when one cell is hot. The distance and ray-crossing tests are higher-order
array expressions evaluated in the JVM, and the answer is one ``array_min``
over ``(distance, country, continent)``, so there is exactly one output row per
input row by construction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.functions.geo import mercator_x, mercator_y

# Reach of the nearest-country match, in projected metres.
DEFAULT_CAP_M = 300_000.0
# Side of a grid cell of the index, in projected metres.
DEFAULT_CELL_M = 250_000.0
# Largest index (bytes, estimated) that is broadcast to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Rough bytes per stored edge in the broadcast index (six doubles + overhead).
_EDGE_BYTES = 64


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """One row per projected ring edge: shape, country, continent and the
    edge's endpoints with the constants the distance tests need.

    Each ring is closed by an edge from its last vertex back to its first;
    zero-length edges (such as that edge on an already closed ring) are dropped.
    """
    rings = boundaries.select(
        "shape_id", "country", "continent", F.explode("rings").alias("ring")
    ).select(
        "shape_id",
        "country",
        "continent",
        F.transform(
            F.filter("ring", lambda v: v["lon"].isNotNull() & v["lat"].isNotNull()),
            lambda v: F.struct(mercator_x(v["lon"]).alias("x"), mercator_y(v["lat"]).alias("y")),
        ).alias("pts"),
    )
    n = F.size("pts")
    edges = rings.where(n >= 2).select(
        "shape_id",
        "country",
        "continent",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), n - 1),
                lambda i: F.struct(
                    F.get("pts", i).alias("a"), F.get("pts", F.pmod(i + 1, n)).alias("b")
                ),
            )
        ).alias("e"),
    )
    x1, y1, x2, y2 = (F.col("e.a.x"), F.col("e.a.y"), F.col("e.b.x"), F.col("e.b.y"))
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    return edges.where(len2 > 0).select(
        "shape_id",
        "country",
        "continent",
        x1.alias("x1"),
        y1.alias("y1"),
        x2.alias("x2"),
        y2.alias("y2"),
        dx.alias("dx"),
        dy.alias("dy"),
        # Constants of the per-point tests, precomputed so that those tests
        # only add and multiply: the edge's y-range and inverse slope for the
        # ray crossing, 1/len^2 for the projection onto the segment.
        F.least(y1, y2).alias("ylo"),
        F.greatest(y1, y2).alias("yhi"),
        F.when(dy != 0, dx / dy).otherwise(F.lit(0.0)).alias("k"),
        (F.lit(1.0) / len2).alias("inv_len2"),
    )


def build_cell_index(boundaries: DataFrame, cap_m: float, cell_m: float) -> DataFrame:
    """Grid index ``(cx, cy, candidates)``; each candidate is
    ``struct(country, continent, ray_edges, near_edges)``: the edges a ray
    from the cell may cross (for the inside test) and the edges within the
    cap of the cell (for the distance)."""
    edges = boundary_edges(boundaries)
    cap = F.lit(float(cap_m))
    size = F.lit(float(cell_m))
    bbox = edges.groupBy("shape_id").agg(
        F.min(F.least("x1", "x2")).alias("minx"),
        F.max(F.greatest("x1", "x2")).alias("maxx"),
        F.min(F.least("y1", "y2")).alias("miny"),
        F.max(F.greatest("y1", "y2")).alias("maxy"),
    )
    cells = (
        bbox.withColumn(
            "cx", F.explode(F.sequence(F.floor((F.col("minx") - cap) / size), F.floor((F.col("maxx") + cap) / size)))
        )
        .withColumn(
            "cy", F.explode(F.sequence(F.floor((F.col("miny") - cap) / size), F.floor((F.col("maxy") + cap) / size)))
        )
        .select("shape_id", "cx", "cy")
    )
    x0 = F.col("cx") * size
    y0 = F.col("cy") * size
    x1c, y1c = x0 + size, y0 + size
    lo_x, hi_x = F.least("x1", "x2"), F.greatest("x1", "x2")
    lo_y, hi_y = F.least("y1", "y2"), F.greatest("y1", "y2")
    # A ray from a point of the cell towards +x may cross the edge...
    crossable = (hi_y >= y0) & (lo_y <= y1c) & (hi_x >= x0)
    # ...or the edge may lie within the cap of the cell.
    near = (hi_y >= y0 - cap) & (lo_y <= y1c + cap) & (hi_x >= x0 - cap) & (lo_x <= x1c + cap)
    edge = F.struct("x1", "y1", "dx", "dy", "ylo", "yhi", "k", "inv_len2")
    relevant = cells.join(edges, "shape_id").where(crossable | near)
    per_shape = relevant.groupBy("cx", "cy", "shape_id", "country", "continent").agg(
        F.collect_list(F.when(crossable, edge)).alias("ray_edges"),
        F.collect_list(F.when(near, edge)).alias("near_edges"),
    )
    return per_shape.groupBy("cx", "cy").agg(
        F.collect_list(F.struct("country", "continent", "ray_edges", "near_edges")).alias("candidates")
    )


def _inside(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd rule: a ray from the point towards +x crosses the rings an odd
    number of times. An edge counts when ``ylo <= py < yhi`` (half-open, so a
    vertex on the ray is counted once) and it lies right of the point."""
    crossings = F.size(
        F.filter(
            edges,
            lambda e: (e["ylo"] <= py) & (py < e["yhi"]) & (px < e["x1"] + (py - e["y1"]) * e["k"]),
        )
    )
    return crossings % 2 == 1


def _edge_distance(edges: Column, px: Column, py: Column) -> Column:
    """Least distance from the point to the edges.

    Per edge, the distance to its start vertex, or the perpendicular distance
    when the point projects inside the segment. End vertices are the start of
    the ring's next edge; one missing from a cell's list is beyond the cap."""

    def sq_dist(e: Column) -> Column:
        u = px - e["x1"]
        v = py - e["y1"]
        to_start = F.pow(u, 2) + F.pow(v, 2)
        along = (u * e["dx"] + v * e["dy"]) * e["inv_len2"]
        across = F.pow(u * e["dy"] - v * e["dx"], 2) * e["inv_len2"]
        return F.least(to_start, F.when(F.abs(along - 0.5) < 0.5, across))

    return F.sqrt(F.array_min(F.transform(edges, sq_dist)))


@dataclass
class BoundaryIndex:
    """A built grid index over a boundary set, ready to join points to."""

    cells: DataFrame
    cap_m: float
    cell_m: float
    broadcast: bool
    estimated_bytes: int
    spread: int = 32

    def nearest(self, points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
        """``points`` with ``country``, ``continent`` and ``distance`` of the
        nearest shape in reach (all null when none is)."""
        size = F.lit(float(self.cell_m))
        valid = F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
        px = F.when(valid, mercator_x(F.col(lon)))
        py = F.when(valid, mercator_y(F.col(lat)))
        keyed = points.withColumn("_px", px).withColumn("_py", py).withColumn(
            "_cx", F.floor(F.col("_px") / size)
        ).withColumn("_cy", F.floor(F.col("_py") / size))
        index = self.cells.withColumnRenamed("cx", "_icx").withColumnRenamed("cy", "_icy")
        # Dealt anew, so that the join shuffles both sides by cell: adaptive
        # execution splits a hot cell only then.
        index = F.broadcast(index) if self.broadcast else index.repartition(self.spread)
        joined = keyed.join(
            index, (F.col("_cx") == F.col("_icx")) & (F.col("_cy") == F.col("_icy")), "left"
        )
        pxc, pyc = F.col("_px"), F.col("_py")
        cap = F.lit(float(self.cap_m))
        flagged = F.transform(
            "candidates",
            lambda c: F.struct(
                _inside(c["ray_edges"], pxc, pyc).alias("inside"),
                c["country"].alias("country"),
                c["continent"].alias("continent"),
                c["near_edges"].alias("edges"),
            ),
        )
        containing = F.filter("_flagged", lambda c: c["inside"])
        # Distance 0 for every shape containing the point; only when none does
        # are edge distances computed.
        best = F.when(
            F.size(containing) > 0,
            F.array_min(
                F.transform(
                    containing,
                    lambda c: F.struct(
                        F.lit(0.0).alias("distance"),
                        c["country"].alias("country"),
                        c["continent"].alias("continent"),
                    ),
                )
            ),
        ).otherwise(
            F.array_min(
                F.filter(
                    F.transform(
                        "_flagged",
                        lambda c: F.struct(
                            _edge_distance(c["edges"], pxc, pyc).alias("distance"),
                            c["country"].alias("country"),
                            c["continent"].alias("continent"),
                        ),
                    ),
                    lambda s: s["distance"] <= cap,
                )
            )
        )
        joined = joined.withColumn("_flagged", flagged)
        return (
            joined.withColumn("_best", best)
            .withColumn("country", F.col("_best.country"))
            .withColumn("continent", F.col("_best.continent"))
            .withColumn("distance", F.col("_best.distance"))
            .drop("_best", "_flagged", "_px", "_py", "_cx", "_cy", "_icx", "_icy", "candidates")
        )


def build_index(
    boundaries: DataFrame,
    cap_m: float = DEFAULT_CAP_M,
    cell_m: float = DEFAULT_CELL_M,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> BoundaryIndex:
    """Build and measure the grid index; broadcast it only if it is small.

    The index is cached, so measuring it and joining against it compute it
    once. Its size depends on the boundary set only, never on the events.
    """
    cells = build_cell_index(boundaries, cap_m, cell_m).cache()
    stats = cells.select(
        F.aggregate(
            "candidates",
            F.lit(0).cast("long"),
            lambda acc, c: acc + F.size(c["ray_edges"]) + F.size(c["near_edges"]),
        ).alias("n")
    ).agg(F.count(F.lit(1)).alias("cells"), F.coalesce(F.sum("n"), F.lit(0)).alias("edges")).first()
    estimated = int(stats["edges"]) * _EDGE_BYTES + int(stats["cells"]) * 64
    return BoundaryIndex(
        cells=cells,
        cap_m=cap_m,
        cell_m=cell_m,
        broadcast=estimated <= max_broadcast_bytes,
        estimated_bytes=estimated,
    )


def assign_country(points: DataFrame, index: BoundaryIndex, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Like :func:`nearest_country`, with the stored defaults: an unmatched or
    empty country becomes ``Unknown``; continent is never defaulted."""
    matched = index.nearest(points, lon, lat)
    return matched.withColumn(
        "country", F.coalesce(F.nullif(F.col("country"), F.lit("")), F.lit(UNKNOWN_COUNTRY))
    ).drop("distance")


# Country given to an event no boundary is near.
UNKNOWN_COUNTRY = "Unknown"


# Built indexes of the current process, most recent last; evicted ones are
# unpersisted.
_BUILT: list[tuple[tuple, BoundaryIndex]] = []
_KEEP = 4


def _file_stamps(boundaries: DataFrame) -> tuple:
    spark = boundaries.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for f in sorted(boundaries.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append((f, status.getLen(), status.getModificationTime()))
    return tuple(stamps)


def shared_index(
    boundaries: DataFrame,
    cap_m: float = DEFAULT_CAP_M,
    cell_m: float = DEFAULT_CELL_M,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> BoundaryIndex:
    """:func:`build_index`, reused across jobs of one session while the
    boundary input is unchanged (same plan, same files, same modification
    times). The boundary set changes rarely; rebuilding its index for every
    job would repeat the same small Spark jobs each time."""
    key = (
        id(boundaries.sparkSession),
        boundaries.semanticHash(),
        _file_stamps(boundaries),
        cap_m,
        cell_m,
        max_broadcast_bytes,
    )
    for k, idx in _BUILT:
        if k == key:
            return idx
    idx = build_index(boundaries, cap_m, cell_m, max_broadcast_bytes)
    _BUILT.append((key, idx))
    while len(_BUILT) > _KEEP:
        _, old = _BUILT.pop(0)
        old.cells.unpersist()
    return idx

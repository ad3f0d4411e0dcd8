"""Point-in-polygon joins planned as equi-joins on a grid.

Spark has no spatial join, and a join whose only condition is a range or
containment test plans as a nested loop.  Here every zone is cut into the
square grid cells its bounding box covers (the *cover*), and a point knows
its own cell, so matching is a hash or sort-merge equi-join on the cell,
with the exact point-in-polygon test as the rest of the join condition.

Each cover row keeps only the zone's edges that can meet a ray cast from a
point of that cell towards +x: edges overlapping the cell's row of the grid
and reaching at least its left side.  Cells that no edge touches are
resolved once, while building the cover, as wholly inside (kept, with no
edges to test) or wholly outside (dropped).  Extra edges never change a
result, so bounds are widened by a small margin against rounding.

The cover depends only on the zones, not on the points.  :func:`zone_layer`
caches it, and reading its grid levels fills the cache, so Spark plans the
join by the cover's true size instead of a guess from the boundary file: it
broadcasts a cover below the broadcast threshold; otherwise both sides
shuffle on the cell and adaptive execution splits cells that hold unusually
many points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions import geometry as G

DEFAULT_CELL_SIZE = 0.01


def prepare_boundaries(zones: DataFrame, wkt_col: str, keep: list[str]) -> DataFrame:
    """Zones from WKT text to ``edges`` plus bounding box, keeping the ``keep`` columns."""
    rings = G.wkt_rings(F.col(wkt_col))
    z = zones.select(*keep, rings.alias("_rings"))
    xs = F.flatten(F.transform(F.col("_rings"), lambda r: F.transform(r["points"], lambda p: p["x"])))
    ys = F.flatten(F.transform(F.col("_rings"), lambda r: F.transform(r["points"], lambda p: p["y"])))
    return z.select(*keep, G.zone_edges(F.col("_rings")).alias("edges"),
                    F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                    F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))


def boundary_summary(zones: DataFrame, wkt_col: str, keep: list[str]) -> DataFrame:
    """Per zone: parts, rings, points as written, bounding box and planar area.

    Area is each outer ring's shoelace area minus that of its holes,
    summed over parts.
    """
    rings = G.wkt_rings(F.col(wkt_col))
    z = zones.select(*keep, rings.alias("_rings"), F.size(G.wkt_parts(F.col(wkt_col))).alias("n_parts"))
    pts = F.flatten(F.transform(F.col("_rings"), lambda r: r["points"]))
    area = F.aggregate(
        F.col("_rings"), F.lit(0.0),
        lambda acc, r: acc + F.when(r["hole"], -1.0).otherwise(1.0) * F.abs(G.ring_signed_area(r["points"])))
    return z.select(
        *keep, F.col("n_parts").cast("int").alias("n_parts"),
        F.size("_rings").cast("int").alias("n_rings"), F.size(pts).cast("int").alias("n_points"),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("min_lon"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("max_lon"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("min_lat"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("max_lat"),
        area.alias("area"))


def cell_width(level: Column, cell_size: float) -> Column:
    """Width of a grid cell at ``level``: ``cell_size * 2**level`` (the same expression on both sides)."""
    return F.lit(float(cell_size)) * F.pow(F.lit(2.0), level.cast("double"))


DEFAULT_MAX_CELLS = 64


def zone_level(cell_size: float, max_cells: int = DEFAULT_MAX_CELLS) -> Column:
    """Finest grid level at which a zone's bounding box spans at most ``max_cells`` cells per axis."""
    extent = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    return F.greatest(F.lit(0), F.ceil(F.log2(extent / (float(cell_size) * max_cells)))).cast("int")


def grid_cover(prepared: DataFrame, keep: list[str], cell_size: float = DEFAULT_CELL_SIZE,
               max_cells: int = DEFAULT_MAX_CELLS) -> DataFrame:
    """One row per zone and grid cell its bounding box covers, except cells wholly outside.

    Grids are nested: level L has cells ``cell_size * 2**L`` wide.  Each
    zone uses the finest level at which its bounding box spans at most
    ``max_cells`` cells per axis, so a large zone costs a bounded number of
    cover rows instead of growing with its area.  Columns: ``keep``,
    ``_lv`` (level), ``_gx``, ``_gy`` (cell indices at that level), ``_full``
    (cell wholly inside, no test needed) and ``_edges`` (edges to test,
    NULL when full).
    """
    z = prepared.withColumn("_lv", zone_level(cell_size, max_cells)).withColumn("_c", cell_width(F.col("_lv"), cell_size))
    c = F.col("_c")
    eps = c * 1e-6
    lo = lambda e, k: F.least(e[f"{k}1"], e[f"{k}2"])
    hi = lambda e, k: F.greatest(e[f"{k}1"], e[f"{k}2"])
    rows = z.select(
        *keep, "_lv", "_c", "edges", "min_x", "max_x",
        F.explode(F.sequence(F.floor(F.col("min_y") / c), F.floor(F.col("max_y") / c))).alias("_gy"))
    band_lo = F.col("_gy") * c - eps
    band_hi = (F.col("_gy") + 1) * c + eps
    rows = rows.select(
        *keep, "_lv", "_c", "min_x", "max_x", "_gy",
        F.filter("edges", lambda e: (hi(e, "y") >= band_lo) & (lo(e, "y") <= band_hi)).alias("_band"))
    cells = rows.select(
        *keep, "_lv", "_c", "_gy", "_band",
        F.explode(F.sequence(F.floor(F.col("min_x") / c), F.floor(F.col("max_x") / c))).alias("_gx"))
    cell_lo = F.col("_gx") * c - eps
    cell_hi = (F.col("_gx") + 1) * c + eps
    cells = cells.select(*keep, "_lv", "_c", "_gx", "_gy",
                         F.filter("_band", lambda e: hi(e, "x") >= cell_lo).alias("_right"))
    touched = F.exists("_right", lambda e: lo(e, "x") <= cell_hi)
    centre_in = G.odd_crossings(F.col("_right"), (F.col("_gx") + 0.5) * c, (F.col("_gy") + 0.5) * c)
    cells = cells.withColumn("_touched", touched)
    return (cells.where(F.col("_touched") | centre_in)
            .select(*keep, "_lv", "_gx", "_gy", (~F.col("_touched")).alias("_full"),
                    F.when(F.col("_touched"), F.col("_right")).alias("_edges")))


COVER_COLUMNS = ("_lv", "_gx", "_gy", "_full", "_edges")


def cover_levels(cover: DataFrame) -> list[int]:
    """The grid levels a cover uses (a few small integers); fills the cache of a cached cover."""
    return sorted(r[0] for r in cover.select("_lv").distinct().collect())


def point_in_zone_join(points: DataFrame, cover: DataFrame, x: Column, y: Column,
                       how: str = "inner", include_boundary: bool = False,
                       cell_size: float = DEFAULT_CELL_SIZE, prefix: str = "_p",
                       levels: list[int] | None = None) -> DataFrame:
    """Points joined to every zone of ``cover`` that contains them.

    ``how`` is ``inner`` (points in no zone vanish) or ``left`` (they keep one
    row of NULL zone attributes).  By default a zone holds only its strict
    interior: a point on an edge or vertex, of an outer ring or a hole, is in
    no zone; ``include_boundary=True`` counts such points as inside.  A point
    with a NULL, NaN or infinite coordinate matches nothing.  ``cover`` must
    come from :func:`grid_cover` with the same ``cell_size``; its columns
    other than the zone attributes are dropped from the result.

    A point has one cell per grid level, so it is probed once per level the
    cover uses (``levels``, read from the cover when not given); with one
    level there is a single probe.  Each point lies in exactly one cell of a
    level, so no match is found twice.
    """
    levels = cover_levels(cover) if levels is None else levels
    lv, gx, gy = f"{prefix}_lv", f"{prefix}_gx", f"{prefix}_gy"
    px, py = f"{prefix}_x", f"{prefix}_y"
    pts = points.withColumns({px: x, py: y})
    if len(levels) == 1:
        pts = pts.withColumn(lv, F.lit(levels[0]))
    else:
        pts = pts.withColumn(lv, F.explode(F.array(*[F.lit(v) for v in (levels or [0])])))
    width = cell_width(F.col(lv), cell_size)
    pts = pts.withColumns({gx: F.when(G.valid_coordinate(F.col(px)), F.floor(F.col(px) / width)),
                           gy: F.when(G.valid_coordinate(F.col(py)), F.floor(F.col(py) / width))})
    zone_cols = [c for c in cover.columns if c not in COVER_COLUMNS]
    # Cover helpers get fixed names and point helpers the prefix; both are
    # dropped after the join, so chained joins with one cover never clash.
    cv = cover.select(*zone_cols, *[F.col(c).alias(f"_z{c}") for c in COVER_COLUMNS])
    edges, X, Y = F.col("_z_edges"), F.col(px), F.col(py)
    if include_boundary:
        test = G.odd_crossings(edges, X, Y) | G.touches_boundary(edges, X, Y)
    else:
        test = G.odd_crossings(edges, X, Y) & ~G.touches_boundary(edges, X, Y)
    cond = ((F.col(lv) == F.col("_z_lv")) & (F.col(gx) == F.col("_z_gx"))
            & (F.col(gy) == F.col("_z_gy")) & (F.col("_z_full") | test))
    if how == "left" and len(levels) > 1:
        return _left_by_coordinates(points, cover, x, y, include_boundary, cell_size, prefix, levels)
    out = pts.join(cv, cond, how)
    return out.drop(lv, gx, gy, px, py, *[f"_z{c}" for c in COVER_COLUMNS])


def _left_by_coordinates(points: DataFrame, cover: DataFrame, x: Column, y: Column, include_boundary: bool,
                         cell_size: float, prefix: str, levels: list[int]) -> DataFrame:
    """Left spatial join when the cover uses several grid levels.

    A left join that probes every level would add a NULL row for each level
    that found nothing.  Instead the distinct coordinates are matched by the
    inner join, and the points take their matches by one left join.
    """
    px, py, fx, fy = f"{prefix}_x", f"{prefix}_y", f"{prefix}_fx", f"{prefix}_fy"
    places = points.select(x.alias(fx), y.alias(fy)).distinct()
    found = point_in_zone_join(places, cover, F.col(fx), F.col(fy), "inner", include_boundary, cell_size, f"{prefix}_in", levels)
    same = (F.col(px) == F.col(fx)) & (F.col(py) == F.col(fy))
    return points.withColumns({px: x, py: y}).join(found, same, "left").drop(px, py, fx, fy)


def with_point(df: DataFrame, lon: str, lat: str, name: str) -> DataFrame:
    """Adds a ``struct<x,y>`` point column; NULL when either coordinate is NULL or NaN."""
    return df.withColumn(name, G.point(F.col(lon), F.col(lat)))


def zone_layer(zones: DataFrame, wkt_col: str, attrs: dict[str, str],
               cell_size: float = DEFAULT_CELL_SIZE, max_cells: int = DEFAULT_MAX_CELLS) -> DataFrame:
    """A boundary table ready to join: attributes renamed by ``attrs`` (old -> new), then covered.

    The cover is cached for the session (memory, then disk), and a later join
    over the same boundaries uses it again; ``unpersist`` frees it.
    """
    renamed = zones.select(*[F.col(old).alias(new) for old, new in attrs.items()], F.col(wkt_col))
    keep = list(attrs.values())
    tasks = zones.sparkSession.sparkContext.defaultParallelism
    spread = renamed.repartition(tasks)  # a boundary file is often one file, hence one task
    return grid_cover(prepare_boundaries(spread, wkt_col, keep), keep, cell_size, max_cells).persist()


def assign_od_zones(legs: DataFrame, cover: DataFrame, origin_attrs: dict[str, str],
                    dest_attrs: dict[str, str], start: str = "s_geom", end: str = "e_geom",
                    cell_size: float = DEFAULT_CELL_SIZE, include_boundary: bool = False,
                    levels: list[int] | None = None) -> DataFrame:
    """Both ends of each leg matched to the zones holding them, unmatched ends NULL.

    Two chained left spatial joins: a leg whose start lies in m zones and end
    in n zones gives max(m, 1) x max(n, 1) rows.  No row id and no join back
    is needed, so equal legs simply stay separate rows.  The attribute maps
    rename the cover's columns for each end.
    """
    levels = cover_levels(cover) if levels is None else levels
    out = point_in_zone_join(legs, cover, F.col(start)["x"], F.col(start)["y"], "left",
                             include_boundary, cell_size, prefix="_s", levels=levels)
    out = out.withColumnsRenamed(origin_attrs)
    out = point_in_zone_join(out, cover, F.col(end)["x"], F.col(end)["y"], "left",
                             include_boundary, cell_size, prefix="_e", levels=levels)
    return out.withColumnsRenamed(dest_attrs)


def assign_layers(points: DataFrame, x: Column, y: Column,
                  layers: list[DataFrame], cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Inner spatial joins over independent layers in turn: a point outside any layer is dropped.

    ``layers`` holds their covers; one output row per point and combination
    of matching zones.
    """
    out = points
    for i, cover in enumerate(layers):
        out = point_in_zone_join(out, cover, x, y, "inner", cell_size=cell_size, prefix=f"_l{i}")
    return out

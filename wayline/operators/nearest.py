"""Nearest-neighbour join on nested grids.

A place has, at every level of a grid whose cells double in width, one cell.
At the finest level at which that cell holds a site, no nearest site is
further away than the cell's diagonal. So the nearest site lies in the nine
cells around the place one level up, which are found by equi-joins: dense areas
search small cells, empty ones large cells, and no place meets every site.

This is done once for each largest cell without a site, not for each place. Of
the sites found, only those that can be nearest to some point of the cell are
kept, then fewer for the smaller cells in it, down to a handful, among which
each place picks its own within its row.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many sites share the finest cell of a site, on average, at most.
SITES_PER_CELL = 4
#: The finest cells are at most so many halvings narrower than the whole.
HALVINGS = 24


def _finest_cell(sites: DataFrame, keys: list[str], corner: tuple[float, float], extent: float) -> float:
    """The largest width, a power of two, at which sites have cells nearly to themselves."""
    top = ceil(log2(extent)) if extent > 0 else 0
    width = F.explode(F.array(*[F.lit(2.0 ** (top - i)) for i in range(HALVINGS + 1)])).alias("_width")
    cell = [F.floor((F.col(f"_{a}") - c) / F.col("_width")).alias(f"_c{a}") for a, c in zip("xy", corner, strict=True)]
    held = sites.select(*keys, "_x", "_y", width).groupBy(*keys, "_width", *cell).count()
    shared = held.groupBy("_width").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("n")).collect()
    return max((r["_width"] for r in shared if r.n <= SITES_PER_CELL), default=2.0 ** (top - HALVINGS))


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _within_reach(near: Column, least: Callable[[Column], Column], most: Callable[[Column], Column]) -> Column:
    """The sites at least as close, at ``least``, as any other is at ``most``; a little more, as coordinates are rounded."""
    reach = F.array(F.array_min(F.transform(near, most)) + 0.001)  # an array, so that it is found once for all sites
    return F.get(F.transform(reach, lambda r: F.filter(near, lambda o: least(o) <= r)), 0)


def with_nearest_site(places: DataFrame, sites: DataFrame, keys: list[str], x: str, y: str, site: str) -> DataFrame:
    """Each row of ``places`` with the nearest of the sites that share its ``keys``, and the planar ``distance``.

    ``places`` have ``keys``, ``x`` and ``y``; ``sites`` have these and ``site``, which may lie at several
    points. Of equally near sites, the least one counts. Coordinates must be finite. A place whose keys
    have no site gives no row.
    """
    at = [F.col(x).alias("_x"), F.col(y).alias("_y")]
    s = sites.groupBy(*keys, *at).agg(F.min(F.struct(F.col(site).alias("site"))).alias("_site")).select(*keys, "_x", "_y", "_site.site")
    bounds = places.select(*at).union(s.select("_x", "_y")).agg(F.min("_x"), F.min("_y"), F.max("_x"), F.max("_y")).first()
    corner = (bounds[0] or 0.0, bounds[1] or 0.0)
    extent = max((bounds[i + 2] or 0.0) - corner[i] for i in range(2))
    width = _finest_cell(s, keys, corner, extent)
    levels = max(0, ceil(log2(extent / width + 1)))  # one cell of the last level holds everything

    def in_cells(a: str, column: Column) -> Column:
        """A coordinate counted in finest cells from the corner."""
        return (column - corner["xy".index(a)]) / width

    def at_level(a: str, level: str) -> Column:
        return F.expr(f"shiftright(_f{a}, {level})")

    def possible(near: Column, level: str) -> Column:
        """Those of some sites that can be nearest to a point of the row's cell at ``level``."""
        size = F.pow(F.lit(2.0), F.col(level))
        low = {a: at_level(a, level) * size for a in "xy"}

        def off(o: Column) -> list[Column]:
            return [in_cells(a, o[f"_s{a}"]) - low[a] for a in "xy"]
        return _within_reach(near, lambda o: _length(*[F.greatest(-d, d - size, F.lit(0.0)) for d in off(o)]),
                             lambda o: _length(*[F.greatest(F.abs(d), F.abs(d - size)) for d in off(o)]))

    cell, fine = [*keys, "_lv", "_cx", "_cy"], [*keys, "_fx", "_fy"]
    every_level = F.explode(F.sequence(F.lit(0), F.lit(levels + 2)))
    located = (s.withColumns({f"_f{a}": F.floor(in_cells(a, F.col(f"_{a}"))) for a in "xy"}).withColumn("_lv", every_level)
               .select(*keys, "_lv", *[at_level(a, "_lv").alias(f"_c{a}") for a in "xy"], F.col("_x").alias("_sx"), F.col("_y").alias("_sy"), "site"))
    p = places.withColumns({f"_f{a}": F.floor(in_cells(a, F.col(c))) for a, c in (("x", x), ("y", y))})
    parents = p.select(*fine).distinct().withColumn("_lv", every_level).withColumns({f"_c{a}": at_level(a, "_lv") for a in "xy"})
    # The largest cell around each finest one that holds no site, at level _top, or else the finest one itself.
    level = (parents.join(located.select(cell).distinct(), cell).groupBy(*fine).agg((F.min("_lv") + 1).alias("_lv"))
             .withColumn("_top", F.greatest(F.col("_lv") - 2, F.lit(0))).withColumn("_mid", F.greatest(F.col("_top") - 3, F.lit(0))).withColumn("_low", F.lit(0)))
    level = level.withColumns({f"_{n}{a}": at_level(a, f"_{n}") for n in ("top", "mid") for a in "xy"})

    top, mid = [*keys, "_lv", "_top", "_topx", "_topy"], ["_mid", "_midx", "_midy"]
    around = F.expr("explode(flatten(transform(sequence(-1, 1), i -> transform(sequence(-1, 1), j -> struct(i, j)))))").alias("_o")
    found = (level.select(*top).distinct().select("*", around)
             .withColumns({f"_c{a}": F.expr(f"shiftright(_top{a}, _lv - _top) + _o.{o}") for a, o in (("x", "i"), ("y", "j"))}).join(located, cell))
    near = found.groupBy(*top).agg(F.collect_list(F.struct("_sx", "_sy", "site")).alias("_near"))
    near = near.withColumns({f"_f{a}": F.expr(f"shiftleft(_top{a}, _top)") for a in "xy"}).select(*top, possible(F.col("_near"), "_top").alias("_near"))
    inner = level.select(*top, *mid).distinct().join(near, top).withColumns({f"_f{a}": F.expr(f"shiftleft(_mid{a}, _mid)") for a in "xy"})
    inner = inner.select(*top, *mid, possible(F.col("_near"), "_mid").alias("_near"))
    near = level.join(inner, [*top, *mid]).select(*fine, possible(F.col("_near"), "_low").alias("_near"))

    def measured(o: Column) -> Column:
        return F.struct(_length(F.col(x) - o["_sx"], F.col(y) - o["_sy"]).alias("distance"), o["site"].alias("site"))

    best = p.join(near, fine).select(*places.columns, F.array_min(F.transform("_near", measured)).alias("_best"))
    return best.select(*places.columns, F.col("_best.site").alias(site), F.col("_best.distance").alias("distance"))


def nearest_site(places: DataFrame, sites: DataFrame, keys: list[str], x: str, y: str, site: str) -> DataFrame:
    """The distinct places with their nearest site, as :func:`with_nearest_site` finds it."""
    return with_nearest_site(places.select(*keys, x, y).distinct(), sites, keys, x, y, site)

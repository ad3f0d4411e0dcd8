"""Tables for planners and publication: flows safe to publish, change against a baseline, use of time, cell density.

Each function takes the DataFrames it reads and returns its result lazily.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.numbers import finite, parse_decimal, trimmed, truncate_to_int
from wayline.functions.timezones import local_time
from wayline.operators import cells as C
from wayline.operators import spatial as S
from wayline.operators import stays as ST
from wayline.plans.activity import IN_SERVICE, agent_homes

# ---------------------------------------------------------------- flows for publication

#: Area levels at which flows are published, finest first.
RELEASE_LEVELS = ("sa2", "sa3", "sa4", "state")


def od_release(wtrips: DataFrame, hierarchy: DataFrame, least_agents: int = 10, levels: Sequence[str] = RELEASE_LEVELS) -> DataFrame:
    """Monthly flows between areas, each with at least ``least_agents`` travellers behind it.

    A flow with fewer travellers is not published at its level; its trips go
    on to the next coarser one, where they count with those of other such
    flows. What is too small even at the last level is left out. Each trip
    counts in one published row at most; repeated trips count once.

    Flows of the finest level may hold any number of travellers, so they are
    counted by a plain aggregate. Later levels only see trips of flows below
    ``least_agents``, few for each pair of areas, so a window can count them.
    """
    trips = wtrips.where("weight >= 1").withColumn("month", F.substring("file_date", 1, 6)).drop("file_date").distinct()
    for end in ("start", "end"):
        units = hierarchy.select(F.col("geo_hierarchy_base_id").alias(f"_{end}"), *[F.col(lv).alias(f"{end}_{lv}") for lv in levels]).distinct()
        trips = trips.join(units, F.col(f"{end}GeoUnitId") == F.col(f"_{end}"))
    ends = [f"{end}_{lv}" for lv in levels for end in ("start", "end")]
    t = trips.groupBy("month", *ends, "agentId").agg(F.count("*").alias("trips"), F.sum(F.col("weight").cast("long")).alias("persons"))

    flow = F.struct("month", *ends[:2])
    enough = t.groupBy(flow.alias("_flow")).agg(F.count_distinct("agentId").alias("_n")).where(F.col("_n") >= least_agents)
    t = t.withColumn("_flow", flow).join(enough, "_flow", "left").withColumn("level", F.when(F.col("_n").isNotNull(), levels[0]))
    for lv in levels[1:]:
        # Trips that are published already lie apart, spread by agent.
        apart = F.when(F.col("level").isNotNull(), F.struct("agentId", *ends))
        pair = [F.when(F.col("level").isNull(), F.col(f"{end}_{lv}")) for end in ("start", "end")]
        agents = F.size(F.collect_set("agentId").over(Window.partitionBy("month", *pair, apart)))
        t = t.withColumn("_n", agents).withColumn("level", F.coalesce("level", F.when(F.col("_n") >= least_agents, lv)))

    def area(end: str) -> Column:
        return F.coalesce(*[F.when(F.col("level") == lv, F.col(f"{end}_{lv}")) for lv in levels])
    return t.where("level is not null").groupBy("month", "level", area("start").alias("origin"), area("end").alias("destination")).agg(
        F.sum("trips").alias("trips"), F.count_distinct("agentId").alias("agents"), F.sum("persons").alias("persons"))


# ---------------------------------------------------------------- change against usual days

def _each_day(df: DataFrame) -> Column:
    """A row for each ``file_date`` of ``df``, which are few."""
    return F.explode(df.agg(F.collect_set("file_date")).scalar())


def _usual(value: str, weekday: Column, baseline: Column) -> Column:
    """The lower median of ``value`` over the baseline days with the row's weekday, a handful for each area."""
    days = F.array_sort(F.collect_list(F.when(baseline, F.col(value))).over(Window.partitionBy("sa4", weekday)))
    return F.get(days, F.floor((F.size(days) - 1) / 2).cast("int"))


def mobility_change(wtrips: DataFrame, stays: DataFrame, hierarchy: DataFrame, days: DataFrame, state: str = "1",
                    first: str = "20200301", last: str = "20200328") -> DataFrame:
    """Per day and SA4 of ``state``: persons travelling and mean minutes near home, against usual days.

    ``days`` holds the ``file_date`` values to report. Usual is the lower
    median of the days from ``first`` to ``last`` with the same weekday.
    Repeated trips of a day count once.
    """
    areas = hierarchy.where(F.col("state") == state).select("sa4").distinct()
    travel = (wtrips.where("weight >= 1").distinct().groupBy("file_date", F.col("origin_sa4").alias("sa4"))
              .agg(F.sum(F.col("weight").cast("long")).alias("travel")))
    near = ST.agent_daily_stay(ST.near_home_stays(stays, state)).where("w >= 1 and stay_dur_mins is not null")
    home = near.join(hierarchy.select(F.col("sa2").alias("home_sa2"), "sa4").distinct(), "home_sa2").groupBy("file_date", "sa4").agg(
        (F.sum(F.col("w") * F.col("stay_dur_mins")) / F.sum("w")).alias("home_mins"))
    # One row for each day and area: small, whatever the number of trips.
    t = (areas.withColumn("file_date", _each_day(days)).join(travel, ["file_date", "sa4"], "left")
         .join(home, ["file_date", "sa4"], "left").withColumn("travel", F.coalesce("travel", F.lit(0))))
    weekday, baseline = F.dayofweek(F.to_date("file_date", "yyyyMMdd")), F.col("file_date").between(first, last)
    t = t.withColumns({f"usual_{c}": _usual(c, weekday, baseline) for c in ("travel", "home_mins")})
    return t.select("file_date", "sa4", "travel", "usual_travel", F.try_divide("travel", "usual_travel").alias("travel_ratio"),
                    "home_mins", "usual_home_mins", F.try_divide("home_mins", "usual_home_mins").alias("home_ratio"))


# ---------------------------------------------------------------- use of time

#: What a person can be doing; where several fit, the first counts.
ACTIVITIES = ("travel", "home", "work", "elsewhere")
_DAY = 86_400_000_000


def _since_midnight(t: Column, date: Column) -> Column:
    """Microseconds of wall-clock time from the start of ``date``, without the session's time zone."""
    days = F.datediff(F.to_date(t), date).cast("long")
    return days * _DAY + F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * 60_000_000 + (
        F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def time_use(stays: DataFrame, trips: DataFrame, hierarchy: DataFrame, sa1_boundaries: DataFrame) -> DataFrame:
    """How residents of each home SA2 spend their day, in mean minutes: travel, home, work, elsewhere and unknown.

    Each moment counts once, for the first of :data:`ACTIVITIES` that covers
    it. A stay is at work if it lies strictly inside the agent's work SA2.
    Agents count on days on which a stay gives them a weight of at least 1.
    """
    parts = F.split("coords", ",")
    s = stays.where("out_time_local > in_time_local").select(
        F.col("agent_id").alias("agentId"), F.col("in_time_local").alias("begin"), F.col("out_time_local").alias("end"), "distance_from_home_1000",
        "work_sa2", truncate_to_int(F.col("w")).alias("w"), F.when(F.size(parts) == 2, parse_decimal(F.get(parts, 0))).alias("x"),
        F.when(F.size(parts) == 2, parse_decimal(F.get(parts, 1))).alias("y"))
    cover = S.zone_layer(sa1_boundaries, "geometry", {"SA2_MAIN16": "sa2"})
    s = S.point_in_zone_join(s, cover, F.when(finite(F.col("x")), F.col("x")), F.when(finite(F.col("y")), F.col("y")), "left")
    kind = F.when(F.col("distance_from_home_1000"), "home").when(F.col("sa2") == F.col("work_sa2"), "work").otherwise("elsewhere")
    s = s.select("agentId", "begin", "end", kind.alias("kind"), "w")

    units = hierarchy.select(F.col("geo_hierarchy_base_id").alias("_unit"), "state").distinct()
    t = trips.where("endTime > startTime").select("agentId", "startTime", "endTime", "startGeoUnitId").join(units, F.col("startGeoUnitId") == F.col("_unit"), "left")
    begin, end = (local_time(F.col(c), F.col("state"), ts_type=trips.schema[c].dataType) for c in ("startTime", "endTime"))
    t = t.select("agentId", begin.alias("begin"), end.alias("end"), F.lit("travel").alias("kind"), F.lit(None).cast("int").alias("w")).where("end > begin")

    last = F.col("end") - F.expr("interval '0.000001' second")
    spans = s.union(t).withColumn("date", F.explode(F.sequence(F.to_date("begin"), F.to_date(last))))
    spans = spans.select("agentId", "date", "kind", "w", F.greatest(_since_midnight(F.col("begin"), F.col("date")), F.lit(0)).alias("from"),
                         F.least(_since_midnight(F.col("end"), F.col("date")), F.lit(_DAY)).alias("to"))
    weights = spans.groupBy("agentId", "date").agg(F.max("w").cast("long").alias("w")).where("w >= 1").join(agent_homes(stays), "agentId")

    # How many spans of each kind begin less those that end at a moment; their running sums say what covers the time up to the next.
    steps = spans.select("agentId", "date", "kind", F.inline(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("step")),
                                                                     F.struct(F.col("to").alias("at"), F.lit(-1).alias("step")))))
    steps = steps.groupBy("agentId", "date", "at").agg(*[F.sum(F.when(F.col("kind") == k, F.col("step")).otherwise(0)).alias(k) for k in ACTIVITIES])
    day = Window.partitionBy("agentId", "date").orderBy("at")
    so_far = day.rowsBetween(Window.unboundedPreceding, 0)
    now = reduce(lambda w, k: w.when(F.col(f"_{k}") > 0, k), ACTIVITIES, F)
    pieces = steps.withColumns({**{f"_{k}": F.sum(k).over(so_far) for k in ACTIVITIES}, "_next": F.lead("at").over(day)}).withColumn("now", now)
    spent = pieces.groupBy("agentId", "date").agg(*[
        (F.coalesce(F.sum(F.when(F.col("now") == k, F.col("_next") - F.col("at"))), F.lit(0)) / 60_000_000).alias(k) for k in ACTIVITIES])
    spent = spent.withColumn("unknown", 1440 - reduce(Column.__add__, [F.col(k) for k in ACTIVITIES]))
    return weights.join(spent, ["agentId", "date"]).groupBy("date", "home_sa2").agg(
        F.sum("w").alias("persons"), *[(F.sum(F.col("w") * F.col(k)) / F.sum("w")).alias(f"{k}_mins") for k in (*ACTIVITIES, "unknown")])


# ---------------------------------------------------------------- cells

def cell_density(cells: DataFrame, sa1_boundaries: DataFrame) -> DataFrame:
    """Cells in service per square degree of each SA2 and snapshot, also where there is none; repeated rows change nothing."""
    zones = sa1_boundaries.select("SA1_MAIN16", "SA2_MAIN16", "geometry").distinct()
    land = S.boundary_summary(zones, "geometry", ["SA2_MAIN16"]).groupBy(F.col("SA2_MAIN16").alias("sa2")).agg(F.sum("area").alias("area"))
    c = C.with_coordinates(cells).where((F.lower(trimmed(F.col("cell_status"))) == IN_SERVICE) & F.col("lac").isNotNull() & F.col("cell_id").isNotNull())
    c = c.select("file_date", "lac", "cell_id", F.col("gda_94_longitude").alias("x"), F.col("gda_94_latitude").alias("y")).distinct()
    cover = S.zone_layer(sa1_boundaries, "geometry", {"SA2_MAIN16": "sa2"})
    found = S.point_in_zone_join(c, cover, F.col("x"), F.col("y"), "inner").groupBy("file_date", "sa2").agg(F.count_distinct("lac", "cell_id").alias("cells"))
    every = land.withColumn("file_date", _each_day(cells))
    out = every.join(found, ["file_date", "sa2"], "left").withColumn("cells", F.coalesce("cells", F.lit(0)))
    return out.select("file_date", "sa2", "area", "cells", F.try_divide("cells", "area").alias("density"))

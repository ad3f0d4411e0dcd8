"""The trip, leg, zone, cell and stay jobs as DataFrame functions.

Each job takes the DataFrames it reads and returns its result lazily.  A
daily job groups within ``file_date`` and a monthly job within the month
``file_date[:6]``, so a call without a period runs every period present at
once and equals the union of the per-period runs.  The period column is
kept (``file_date`` for daily results, ``month`` for monthly ones) so the
runners can store one directory per period; :func:`public` drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.digests import with_digests
from wayline.functions.numbers import parse_decimal
from wayline.operators import cells as C
from wayline.operators import legs as L
from wayline.operators import spatial as S
from wayline.operators import stays as ST
from wayline.operators import trips as T
from wayline.operators import weighted as W

def month_of_file() -> "F.Column":
    """The month ``YYYYMM`` of the day a row arrived in."""
    return F.substring(F.col("file_date"), 1, 6)


def public(df: DataFrame) -> DataFrame:
    """The result without its period column."""
    return df.drop("file_date", "month")


def _in_period(df: DataFrame, day: str | None = None, month: str | None = None) -> DataFrame:
    if day is not None:
        df = df.where(F.col("file_date") == day)
    if month is not None:
        df = df.where(F.col("file_date").startswith(month))
    return df


# ---------------------------------------------------------------- trips

def weighted_trips(trips: DataFrame, weights: DataFrame, hierarchy: DataFrame,
                   day: str | None = None, state: str = "1") -> DataFrame:
    """Trips of one day (or every day) of agents with a usable weight, touching ``state``."""
    return T.weighted_trips(_in_period(trips, day), _in_period(weights, day), hierarchy, state)


TRIP_LEG_KEY = [
    "file_date", "agentId", "startTimeConverted", "dominantMode",
    "origin_state", "destination_state", "origin_gcc", "destination_gcc",
    "origin_sa4", "destination_sa4", "origin_sa3", "destination_sa3",
    "listOfModes", "listOfLinks", "distance", "leg_mode", "routeTaken",
]

TRIP_LEG_COLUMNS = [
    "agentId", "startTimeConverted", "dominantMode", "origin_state", "destination_state",
    "origin_gcc", "destination_gcc", "origin_sa4", "destination_sa4", "origin_sa3",
    "destination_sa3", "listOfModes", "leg_mode", "leg_start_time", "leg_end_time",
    "original_trip_distance", "leg_distance", "leg_links", "weight", "date",
]


def trip_legs(wtrips: DataFrame) -> DataFrame:
    """Legs of all weighted trips, equal legs of a day merged.

    Legs equal on :data:`TRIP_LEG_KEY` (which holds the route text, and so
    the leg times) are one row standing for every copy: distances and links
    add up over the copies and the weight is the largest.  Leg times are
    parsed leniently (space or T, optional fraction).
    """
    legs = L.explode_legs(wtrips, keep=[c for c in TRIP_LEG_KEY if c not in ("leg_mode", "routeTaken")]
                          + ["weight"])
    legs = legs.where(F.col("routeTaken").isNotNull())
    merged = L.with_route_times(L.with_leg_totals(L.merge_equal_legs(legs, TRIP_LEG_KEY), "_copies"))
    return merged.select(
        *TRIP_LEG_COLUMNS[:13],
        F.col("leg_start_ts").alias("leg_start_time"), F.col("leg_end_ts").alias("leg_end_time"),
        F.col("distance").alias("original_trip_distance"), "leg_distance", "leg_links", "weight",
        F.to_date("startTimeConverted").alias("date"), "file_date")


MULTIMODAL_KEY = [
    "file_date", "agentId", "startTimeConverted", "dominantMode",
    "origin_state", "destination_state", "origin_gcc", "destination_gcc",
    "origin_sa4", "destination_sa4", "leg_mode", "routeTaken", "start_loc", "end_loc",
]

MULTIMODAL_COLUMNS = [
    "agentId", "startTimeConverted", "dominantMode", "origin_sa4", "destination_sa4",
    "leg_start_date", "leg_mode", "leg_start_time", "leg_end_time", "leg_duration",
    "start_loc", "end_loc", "leg_distance", "leg_links", "weight",
]


def multimodal_legs(wtrips: DataFrame) -> DataFrame:
    """Legs of weighted trips with two or more mode entries, equal legs of a day merged.

    Times stay as written; the duration uses the strict parser of the
    first 19 characters; endpoints are ``"lon,lat"`` text.
    """
    trips = T.multi_mode(wtrips)
    legs = L.explode_legs(trips, keep=[c for c in MULTIMODAL_KEY[:10]] + ["weight"])
    legs = legs.where(F.col("routeTaken").isNotNull()).withColumns({
        "start_loc": L.loc_text("startLon", "startLat"), "end_loc": L.loc_text("endLon", "endLat")})
    merged = L.with_route_times(L.with_leg_totals(L.merge_equal_legs(legs, MULTIMODAL_KEY), "_copies"))
    merged = merged.withColumn("leg_start_date", F.substring("leg_start_time", 1, 10))
    return merged.select(*MULTIMODAL_COLUMNS, "file_date")


TRIP_ATTRIBUTES = [
    "startTimeConverted", "agentId", "dominantMode", "origin_state", "origin_gcc", "origin_sa4",
    "destination_state", "destination_gcc", "destination_sa4", "distance", "weight",
]


def single_mode_trips(wtrips: DataFrame, month: str | None = None) -> DataFrame:
    """Weighted trips with fewer than two mode entries: projected, then distinct per month, then dated."""
    t = T.single_mode(_in_period(wtrips, month=month))
    proj = t.select(month_of_file().alias("month"), *TRIP_ATTRIBUTES,
                    F.col("listOfLinks").alias("listofLinks"), F.lit("1").alias("retain"))
    return proj.distinct().withColumn("date", F.to_date("startTimeConverted"))


def monthly_trips(wtrips: DataFrame, month: str | None = None) -> DataFrame:
    """Weighted trips distinct on whole rows within a month, then projected and dated.

    The day a row arrived in is not part of the row, so copies from two days
    of one month are one row.  Repeats go before the projection, so rows
    differing only in dropped columns remain as equal output rows.  Digests
    stand for the nested columns, none of which is in the result.
    """
    t = with_digests(_in_period(wtrips, month=month))
    whole = t.select(month_of_file().alias("month"), *T.WEIGHTED_TRIP_COLUMNS).distinct()
    return whole.select("month", *TRIP_ATTRIBUTES, F.to_date("startTimeConverted").alias("date"))


MONTHLY_LEG_COLUMNS = [
    "agentId", "leg_start_date", "leg_mode", "leg_start_time", "leg_end_time", "leg_duration",
    "leg_distance", "weight", "start_lon", "start_lat", "end_lon", "end_lat", "listOfLinks",
]


def monthly_legs(mlegs: DataFrame, month: str | None = None) -> DataFrame:
    """Multi-mode legs distinct within a month, trip context dropped, endpoints as numbers."""
    t = _in_period(mlegs, month=month)
    whole = t.select(month_of_file().alias("month"), *MULTIMODAL_COLUMNS).distinct()
    part = lambda c, i: parse_decimal(F.get(F.split(F.col(c), ","), i))
    return whole.select(
        "month", "agentId", "leg_start_date", "leg_mode", "leg_start_time", "leg_end_time",
        "leg_duration", "leg_distance", "weight",
        part("start_loc", 0).alias("start_lon"), part("start_loc", 1).alias("start_lat"),
        part("end_loc", 0).alias("end_lon"), part("end_loc", 1).alias("end_lat"),
        F.concat_ws(",", F.col("leg_links")).alias("listOfLinks"))


LEG_POINT_COLUMNS = [
    "agentId", "leg_mode", "leg_start_date", "leg_start_time", "leg_end_time", "leg_duration",
    "leg_distance", "listOflinks", "weight", "s_geom", "e_geom",
]


def leg_points(mlegs: DataFrame) -> DataFrame:
    """Monthly legs with start and end points in place of the four coordinates."""
    pts = S.with_point(S.with_point(mlegs, "start_lon", "start_lat", "s_geom"), "end_lon", "end_lat", "e_geom")
    return pts.select(
        "month", "agentId", "leg_mode", "leg_start_date", "leg_start_time", "leg_end_time",
        "leg_duration", "leg_distance", F.col("listOfLinks").alias("listOflinks"), "weight", "s_geom", "e_geom")


# ---------------------------------------------------------------- zones

SA4_LEVELS = ["sa4", "gcc", "state"]
SA1_LEVELS = ["sa1", "gcc", "state"]


def leg_zone_cover(zones: DataFrame, levels: list[str], cell_size: float = S.DEFAULT_CELL_SIZE,
                   wkt_col: str = "geom") -> DataFrame:
    """Grid cover of a leg boundary table whose attributes are named ``origin_<level>``.

    The cover's attributes are named ``_zone_<level>`` until a join renames
    them for the end they describe.
    """
    return S.zone_layer(zones, wkt_col, {f"origin_{lv}": f"_zone_{lv}" for lv in levels}, cell_size)


def leg_zones(points: DataFrame, zones: DataFrame, levels: list[str],
              cell_size: float = S.DEFAULT_CELL_SIZE) -> DataFrame:
    """Each leg with the zones holding its start and end (strict interior), unmatched ends NULL."""
    cover = leg_zone_cover(zones, levels, cell_size)
    out = S.assign_od_zones(points, cover, {f"_zone_{lv}": f"origin_{lv}" for lv in levels},
                            {f"_zone_{lv}": f"destination_{lv}" for lv in levels}, cell_size=cell_size)
    return out.select("month", *LEG_POINT_COLUMNS[:-2],
                      *[f"origin_{lv}" for lv in levels], *[f"destination_{lv}" for lv in levels])


def leg_zones_sa4(points: DataFrame, sa4_zones: DataFrame, cell_size: float = S.DEFAULT_CELL_SIZE) -> DataFrame:
    return leg_zones(points, sa4_zones, SA4_LEVELS, cell_size)


def leg_zones_sa1(points: DataFrame, sa1_zones: DataFrame, cell_size: float = S.DEFAULT_CELL_SIZE) -> DataFrame:
    return leg_zones(points, sa1_zones, SA1_LEVELS, cell_size)


SA1_LAYER = {"SA1_MAIN16": "sa1", "SA2_MAIN16": "sa2", "SA2_NAME16": "sa2_name",
             "STE_CODE16": "state", "STE_NAME16": "state_name"}
SUBURB_LAYER = {"SSC_CODE16": "suburb_code", "SSC_NAME16": "suburb_name"}

CELL_ZONE_COLUMNS = [
    "cgi", "site_name", "cell_name", "cell_status", "lga_name", "sa3_code", "site_type",
    "gda_94_longitude", "gda_94_latitude", "file_date", "sa1", "sa2", "sa2_name", "state",
    "state_name", "suburb_name", "suburb_code",
]


def cell_zones(cells: DataFrame, sa1_boundaries: DataFrame, suburb_boundaries: DataFrame,
               day: str | None = None, cell_size: float = S.DEFAULT_CELL_SIZE) -> DataFrame:
    """Cells with their SA1 and suburb; a cell outside either layer is dropped.

    Two chained inner spatial joins over independent layers, one row per
    cell row, SA1 match and suburb match.
    """
    c = C.with_cgi(C.with_coordinates(_in_period(cells, day)))
    layers = [S.zone_layer(b, "geometry", attrs, cell_size)
              for b, attrs in ((sa1_boundaries, SA1_LAYER), (suburb_boundaries, SUBURB_LAYER))]
    j = S.assign_layers(c, F.col("gda_94_longitude"), F.col("gda_94_latitude"), layers, cell_size)
    return j.select(*CELL_ZONE_COLUMNS)


# ---------------------------------------------------------------- stays

STAY_STAT_COLUMNS = [
    "home_sa2", "date", "unique_agents", "total_duration_mins", "mean_stay_duration",
    "median_stay_duration", "category", "sa2_name", "sa3_name", "sa4_name", "gcc_name",
]


def _stay_stats(days: DataFrame, keys: list[str]) -> DataFrame:
    return W.weighted_stats(days, keys, "stay_dur_mins", "w", {"median_stay_duration": 0.5},
                            "unique_agents", "total_duration_mins", "mean_stay_duration")


def home_stay_stats(stays: DataFrame, hierarchy: DataFrame, month: str | None = None,
                    state: str = "1") -> DataFrame:
    """Per day and home SA2 of ``state``: weighted population near home, total, mean and median minutes."""
    stats = _stay_stats(ST.home_agent_days(stays, state, month), ["file_date", "home_sa2"])
    stats = stats.withColumnRenamed("file_date", "date").withColumn("category", F.lit(ST.HOME_CATEGORY))
    return ST.attach_area_names(stats, hierarchy).select(*STAY_STAT_COLUMNS)


def home_stay_median_approx(stays: DataFrame, hierarchy: DataFrame, month: str | None = None,
                            state: str = "1") -> DataFrame:
    """The statistics for users who accept a median within one ten-thousandth of the rank.

    The exact median of :func:`home_stay_stats` is within that bound and costs
    less than a sketch over rows repeated by weight, so it is what they get.
    """
    return home_stay_stats(stays, hierarchy, month, state)


def home_stay_stats_national(stays: DataFrame, hierarchy: DataFrame, month: str | None = None) -> DataFrame:
    """:func:`home_stay_stats` for every state 1 to 9 in one pass, with ``state`` added."""
    days = ST.agent_daily_stay(ST.near_home_stays_any_state(stays, month))
    state = F.substring(F.col("home_sa2"), 1, 1)
    days = days.where((F.col("w") >= 1) & state.isin(*[str(s) for s in range(1, 10)]))
    stats = _stay_stats(days, ["file_date", "home_sa2"])
    stats = stats.withColumnRenamed("file_date", "date").withColumn("category", F.lit(ST.HOME_CATEGORY))
    out = ST.attach_area_names(stats, hierarchy)
    return out.select(*STAY_STAT_COLUMNS, F.substring("home_sa2", 1, 1).alias("state"))

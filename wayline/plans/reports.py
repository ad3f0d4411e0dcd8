"""Reports and step-level views built on the jobs.

Every function takes DataFrames and returns a lazy result; none collects
rows.  Aggregations group on their report keys with Spark's partial
(map-side) aggregation, so a hot key such as one busy area costs one
pre-aggregated row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions import routes as R
from wayline.functions.digests import with_digests
from wayline.functions.numbers import parse_decimal, trimmed, truncate_to_int
from wayline.operators import cells as C
from wayline.operators import legs as L
from wayline.operators import spatial as S
from wayline.operators import stays as ST
from wayline.operators import trips as T
from wayline.operators import weighted as W
from wayline.plans import jobs as J

TRIP_ID = ["agentId", "startTime", "file_date"]


# ---------------------------------------------------------------- trip steps

def attach_weights_view(trips: DataFrame, weights: DataFrame) -> DataFrame:
    """Every trip paired with each cleaned weight of its agent and day."""
    t = trips.select(*TRIP_ID, "startGeoUnitId", "endGeoUnitId")
    return T.attach_weights(t, T.clean_weights(weights)).select(
        "agentId", "startTime", "file_date", "startGeoUnitId", "endGeoUnitId", "weight")


def attach_od_areas_view(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Every trip with state, GCC, SA4 and SA3 of both ends (NULL when unmatched)."""
    t = trips.select(*TRIP_ID, "startGeoUnitId", "endGeoUnitId")
    out = T.attach_od_areas(t, hierarchy)
    return out.select(*TRIP_ID, "startGeoUnitId", "endGeoUnitId",
                      *[f"origin_{lv}" for lv in T.OD_LEVELS], *[f"destination_{lv}" for lv in T.OD_LEVELS])


def trips_touching_state_view(trips: DataFrame, hierarchy: DataFrame, state: str = "1") -> DataFrame:
    """Trips starting or ending in ``state`` by the hierarchy's state of either end."""
    t = trips.select(*TRIP_ID, "startGeoUnitId", "endGeoUnitId")
    out = T.trips_touching(T.attach_od_areas(t, hierarchy, levels=["state"]), state)
    return out.select(*TRIP_ID, "startGeoUnitId", "endGeoUnitId", "origin_state", "destination_state")


def local_start_time_view(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Trip starts as wall-clock time of the origin's state, with the local date."""
    t = trips.select(*TRIP_ID, "startGeoUnitId")
    origin = T.with_role(hierarchy, "origin_", ["state"])
    t = t.join(origin, t["startGeoUnitId"] == origin["_origin_unit"], "left")
    t = T.with_local_start(t)
    return t.select(*TRIP_ID, "origin_state", "startTimeConverted",
                    F.to_date("startTimeConverted").alias("local_date"))


def trip_mode_branch(trips: DataFrame) -> DataFrame:
    """Each trip labelled single-mode or multi-mode by its number of mode entries."""
    n = T.mode_count().cast("int")
    return trips.select(*TRIP_ID, n.alias("n_modes"),
                        F.when(n >= 2, "multi").otherwise("single").alias("branch"))


def unknown_area_trips(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Per day: trips whose origin or destination unit is missing or not in the hierarchy."""
    ids = hierarchy.select(F.col("geo_hierarchy_base_id").alias("_id")).distinct()
    t = trips.select("file_date", "startGeoUnitId", "endGeoUnitId")
    so = ids.select(F.col("_id").alias("_so"))
    de = ids.select(F.col("_id").alias("_de"))
    t = t.join(so, t["startGeoUnitId"] == so["_so"], "left")
    t = t.join(de, t["endGeoUnitId"] == de["_de"], "left")
    uo, ud = F.col("_so").isNull(), F.col("_de").isNull()
    return t.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(uo).alias("unknown_origin"),
        F.count_if(ud).alias("unknown_destination"), F.count_if(uo & ud).alias("both_unknown"))


def trip_duplicates_report(trips: DataFrame) -> DataFrame:
    """Per day: rows, distinct whole rows, repeats, and near repeats differing only in end time."""
    others = [c for c in trips.columns if c != "endTime"]
    rows = with_digests(trips).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    but_end = rows.groupBy(*others).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_ends"))
    out = but_end.groupBy("file_date").agg(F.sum("_rows").alias("rows"), F.sum("_ends").alias("distinct_rows"),
                                           F.count_if(F.col("_ends") >= 2).alias("near_repeats"))
    return out.select("file_date", "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "near_repeats")


def weight_quality_report(weights: DataFrame) -> DataFrame:
    """Per day: weight rows kept, zero, negative, unreadable, and repeated or conflicting keys."""
    w = truncate_to_int(parse_decimal(F.col("weight"), allow_special=False))
    rows = weights.select("file_date", "agentId", w.alias("_w"))
    kept = F.col("_w").isNotNull() & (F.col("_w") != 0)
    per_key = rows.groupBy("file_date", "agentId").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct(F.when(kept, F.col("_w"))).alias("_kinds"),
        F.count_if(kept).alias("_kept"), F.count_if(F.col("_w") == 0).alias("_zero"),
        F.count_if(kept & (F.col("_w") < 0)).alias("_neg"), F.count_if(F.col("_w").isNull()).alias("_bad"))
    return per_key.groupBy("file_date").agg(
        F.sum("_n").alias("rows"), F.sum("_kept").alias("kept"), F.sum("_zero").alias("zero"),
        F.sum("_neg").alias("negative"), F.sum("_bad").alias("unreadable"),
        F.count_if(F.col("_n") >= 2).alias("repeated_keys"),
        F.count_if(F.col("_kinds") >= 2).alias("conflicting_keys"))


def weighted_population_daily(clean: DataFrame) -> DataFrame:
    """Per day: distinct weighted agents and the population they stand for (largest weight each)."""
    per_agent = clean.groupBy("file_date", "agentId").agg(F.max("weight").alias("_w"))
    return per_agent.groupBy("file_date").agg(F.count(F.lit(1)).alias("agents"),
                                              F.sum(F.col("_w").cast("long")).alias("population"))


def distinct_agents_approx(trips: DataFrame, hierarchy: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct agents per day and origin SA2, from mergeable HLL sketches.

    With ``lg_config_k = 14`` the relative standard error is under 1%; small
    groups are held as exact lists of hashes inside the sketch.
    """
    sa2 = hierarchy.select(F.col("geo_hierarchy_base_id").alias("_unit"), F.col("sa2").alias("origin_sa2")).distinct()
    t = trips.select("file_date", "agentId", "startGeoUnitId")
    t = t.join(sa2, t["startGeoUnitId"] == sa2["_unit"], "left")
    return t.groupBy("file_date", "origin_sa2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("agentId", lg_config_k)).cast("long").alias("agents"))


def agent_day_summary(wtrips: DataFrame) -> DataFrame:
    """Per agent and day: weighted trips, total distance, weight, first start and last end."""
    return wtrips.groupBy("agentId", "file_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("distance").alias("distance"),
        F.max("weight").alias("weight"), F.min("startTime").alias("first_start"),
        F.max("endTime").alias("last_end"))


def od_matrix(trips: DataFrame, level: str) -> DataFrame:
    """Per local date and origin and destination area: trips and persons."""
    return trips.groupBy(F.to_date("startTimeConverted").alias("date"), f"origin_{level}",
                         f"destination_{level}").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("weight").cast("long")).alias("persons"))


def hourly_departures(mtrips: DataFrame) -> DataFrame:
    """Departures per local date, wall-clock hour and origin GCC."""
    return mtrips.groupBy("date", F.hour("startTimeConverted").cast("int").alias("hour"), "origin_gcc").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("weight").cast("long")).alias("persons"))


def intrazonal_share(mtrips: DataFrame) -> DataFrame:
    """Per date and origin SA4: persons, those ending in the same SA4, and the share."""
    t = mtrips.where(F.col("origin_sa4").isNotNull())
    w = F.col("weight").cast("long")
    out = t.groupBy("date", "origin_sa4").agg(
        F.sum(w).alias("persons"),
        F.coalesce(F.sum(F.when(F.col("destination_sa4") == F.col("origin_sa4"), w)), F.lit(0)).alias("intrazonal_persons"))
    return out.withColumn("share", F.try_divide(F.col("intrazonal_persons"), F.nullif(F.col("persons"), F.lit(0))).cast("double"))


def trip_distance_by_mode(mtrips: DataFrame) -> DataFrame:
    """Per dominant mode: trips, persons, weighted mean and median distance."""
    t = mtrips.where(F.col("weight") >= 1)
    out = W.weighted_stats(t, ["dominantMode"], "distance", "weight", {"median_distance": 0.5},
                           "persons", "_total", "mean_distance", rows_name="trips")
    return out.select("dominantMode", "trips", "persons", "mean_distance", "median_distance")


# ---------------------------------------------------------------- legs and routes

def leg_rows(trips: DataFrame) -> DataFrame:
    """One row per leg of every trip with its position, mode, route and end coordinates."""
    return L.explode_legs(trips, keep=TRIP_ID)


def leg_routes(trips: DataFrame) -> DataFrame:
    """One row per leg with only its route text, so the scan skips the other leg fields."""
    return L.explode_leg_fields(trips, TRIP_ID, ["routeTaken"])


def route_segments(trips: DataFrame) -> DataFrame:
    """One row per ``->`` piece of every non-NULL route, fields as written."""
    return L.explode_segments(leg_routes(trips), keep=TRIP_ID + ["leg_pos"])


def route_leg_times(trips: DataFrame) -> DataFrame:
    """Leg start and end text from the route, parsed leniently, and the strict duration."""
    legs = leg_routes(trips).where(F.col("routeTaken").isNotNull())
    return L.with_route_times(legs).select(*TRIP_ID, "leg_pos", "leg_start_time", "leg_end_time",
                                           "leg_start_ts", "leg_end_ts", "leg_duration")


def leg_totals_unmerged(trips: DataFrame) -> DataFrame:
    """Distance and links of every leg, one row per leg, equal legs kept apart."""
    legs = leg_routes(trips).where(F.col("routeTaken").isNotNull())
    return L.with_leg_totals(legs).select(*TRIP_ID, "leg_pos", "leg_distance", "leg_links")


def route_quality_report(trips: DataFrame) -> DataFrame:
    """Per day: legs whose route is missing, empty, or gives no time, duration or distance."""
    legs = L.with_route_times(leg_routes(trips))
    route = F.col("routeTaken")
    has = route.isNotNull()
    dists = R.segment_distances(route)
    return legs.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("legs"), F.count_if(~has).alias("null_route"),
        F.count_if(route == "").alias("empty_route"),
        F.count_if(has & F.col("leg_start_ts").isNull()).alias("no_start"),
        F.count_if(has & F.col("leg_duration").isNull()).alias("no_duration"),
        F.count_if(has & ~F.exists(dists, lambda x: x.isNotNull())).alias("no_distance"),
        F.count_if(has & F.exists(dists, lambda x: F.isnan(x))).alias("nan_distance"))


def link_volume_daily(tlegs: DataFrame) -> DataFrame:
    """Per local date and link: traversals and traversals weighted by persons."""
    links = tlegs.select("date", "weight", F.explode("leg_links").alias("link"))
    return links.groupBy("date", "link").agg(F.count(F.lit(1)).alias("traversals"),
                                             F.sum(F.col("weight").cast("long")).alias("weighted_traversals"))


def mode_share_daily(tlegs: DataFrame) -> DataFrame:
    """Per date, origin SA4 and leg mode: legs, weighted legs and share of the date and SA4."""
    out = tlegs.groupBy("date", "origin_sa4", "leg_mode").agg(
        F.count(F.lit(1)).alias("legs"), F.sum(F.col("weight").cast("long")).alias("weighted_legs"))
    total = F.sum("weighted_legs").over(Window.partitionBy("date", "origin_sa4"))
    return out.withColumn("share", F.try_divide(F.col("weighted_legs"), F.nullif(total, F.lit(0))).cast("double"))


def leg_od(zoned: DataFrame, level: str) -> DataFrame:
    """Per leg date and origin and destination zone: legs and weighted legs."""
    return zoned.groupBy("leg_start_date", f"origin_{level}", f"destination_{level}").agg(
        F.count(F.lit(1)).alias("legs"), F.sum(F.col("weight").cast("long")).alias("weighted_legs"))


def _legs_with_duration(mlegs: DataFrame) -> DataFrame:
    return mlegs.where(F.col("leg_duration").isNotNull() & (F.col("weight") >= 1))


def leg_duration_by_mode(mlegs: DataFrame) -> DataFrame:
    """Per leg mode: legs, persons, weighted mean and median duration."""
    out = W.weighted_stats(_legs_with_duration(mlegs), ["leg_mode"], "leg_duration", "weight",
                           {"median_duration": 0.5}, "persons", "_total", "mean_duration", rows_name="legs")
    return out.select("leg_mode", "legs", "persons", "mean_duration", "median_duration")


def leg_duration_quantiles(mlegs: DataFrame) -> DataFrame:
    """Per leg date and mode: legs, persons and weighted 10th, 50th and 90th percentile durations.

    The lower weighted quantiles are computed exactly from the weighted
    histogram of durations, which meets any rank-error bound.
    """
    out = W.weighted_stats(_legs_with_duration(mlegs), ["leg_start_date", "leg_mode"], "leg_duration", "weight",
                           {"p10": 0.1, "p50": 0.5, "p90": 0.9}, "persons", "_total", "_mean", rows_name="legs")
    return out.select("leg_start_date", "leg_mode", "legs", "persons", "p10", "p50", "p90")


# ---------------------------------------------------------------- points and zones

def leg_start_points_in_zones(trips: DataFrame, sa1_zones: DataFrame, include_boundary: bool = False,
                              cell_size: float = S.DEFAULT_CELL_SIZE) -> DataFrame:
    """Leg start points matched to the SA1 zones holding them."""
    cover = S.zone_layer(sa1_zones, "geom", {"origin_sa1": "origin_sa1"}, cell_size)
    pts = L.explode_leg_fields(trips, TRIP_ID, ["startLon", "startLat"])
    out = S.point_in_zone_join(pts, cover, F.col("startLon"), F.col("startLat"), "inner",
                               include_boundary, cell_size)
    return out.select(*TRIP_ID, "leg_pos", "origin_sa1")


def cells_in_suburbs(cells: DataFrame, suburbs: DataFrame, cell_size: float = S.DEFAULT_CELL_SIZE) -> DataFrame:
    """Every cell row with each suburb strictly holding it, or one row of NULLs."""
    cover = S.zone_layer(suburbs, "geometry", J.SUBURB_LAYER, cell_size)
    c = C.with_coordinates(cells).select("file_date", "site_id", "lac", "cell_id",
                                         "gda_94_longitude", "gda_94_latitude")
    out = S.point_in_zone_join(c, cover, F.col("gda_94_longitude"), F.col("gda_94_latitude"), "left",
                               cell_size=cell_size)
    return out.select("file_date", "site_id", "lac", "cell_id", "suburb_code", "suburb_name")


def boundary_table(sa1_boundaries: DataFrame) -> DataFrame:
    """Each SA1 boundary: parts, rings, points, bounding box and area from its WKT."""
    z = sa1_boundaries.select(F.col("SA1_MAIN16").alias("sa1"), "geometry")
    return S.boundary_summary(z, "geometry", ["sa1"])


def zone_layer_agreement(points: DataFrame, sa1_zones: DataFrame, sa4_zones: DataFrame,
                         cell_size: float = S.DEFAULT_CELL_SIZE) -> DataFrame:
    """Whether the SA1 and SA4 layers agree on the SA4 of each leg start point."""
    sa1 = S.zone_layer(sa1_zones, "geom", {"origin_sa4": "via_sa1"}, cell_size)
    sa4 = S.zone_layer(sa4_zones, "geom", {"origin_sa4": "via_sa4"}, cell_size)
    p = points.select("s_geom")
    x, y = F.col("s_geom")["x"], F.col("s_geom")["y"]
    p = S.point_in_zone_join(p, sa1, x, y, "left", cell_size=cell_size, prefix="_a")
    p = S.point_in_zone_join(p, sa4, x, y, "left", cell_size=cell_size, prefix="_b")
    a, b = F.col("via_sa1"), F.col("via_sa4")
    outcome = (F.when(a.isNotNull() & b.isNotNull() & (a == b), "agree")
               .when(a.isNotNull() & b.isNotNull(), "differ")
               .when(a.isNotNull(), "sa1_only").when(b.isNotNull(), "sa4_only").otherwise("neither"))
    return p.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("legs"))


# ---------------------------------------------------------------- cells

def cell_cgi(cells: DataFrame) -> DataFrame:
    return cells.select("file_date", "site_id", "lac", "cell_id", C.cgi().alias("cgi"))


def cells_per_area(zoned: DataFrame, code: str, name: str) -> DataFrame:
    """Distinct cells and rows per area of zoned cells."""
    return zoned.groupBy(code, name).agg(F.count_distinct("cgi").alias("cells"),
                                         F.count(F.lit(1)).alias("rows"))


def cell_sa3_mismatch(zoned: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Zoned cells whose recorded SA3 differs from the SA3 of the SA1 they lie in."""
    sa3 = hierarchy.select(F.col("geo_hierarchy_base_id").alias("_unit"),
                           F.col("sa3").alias("location_sa3")).distinct()
    z = zoned.select("cgi", "site_name", "sa1", "sa3_code")
    z = z.join(sa3, z["sa1"] == sa3["_unit"], "left")
    keep = (F.col("sa3_code").isNull() | F.col("location_sa3").isNull()
            | (F.col("sa3_code") != F.col("location_sa3")))
    return z.where(keep).select("cgi", "site_name", "sa1", "sa3_code", "location_sa3")


# ---------------------------------------------------------------- stays

def weighted_stay_summary(days: DataFrame) -> DataFrame:
    """Per day and home SA2 (any state): Σw, Σw·minutes and their mean."""
    out = W.weighted_stats(days, ["file_date", "home_sa2"], "stay_dur_mins", "w", None,
                           "unique_agents", "total_duration_mins", "mean_stay_duration")
    return out.select("file_date", "home_sa2", "unique_agents", "total_duration_mins", "mean_stay_duration")


STAY_QUANTILES = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}


def weighted_stay_quantiles(days: DataFrame) -> DataFrame:
    """Per day and home SA2: exact lower weighted quantiles of daily near-home minutes."""
    return W.weighted_quantiles(days, ["file_date", "home_sa2"], "stay_dur_mins", "w", STAY_QUANTILES)


def stay_stats_by_area(stays: DataFrame, hierarchy: DataFrame, code: str, name: str,
                       month: str | None = None, state: str = "1") -> DataFrame:
    """Daily near-home stay statistics per ``code`` area of the state, weighted by persons."""
    days = ST.home_agent_days(stays, state, month)
    areas = hierarchy.select(F.col("sa2").alias("home_sa2"), code, name).distinct()
    days = days.join(areas, "home_sa2", "inner")
    out = W.weighted_stats(days, ["file_date", code, name], "stay_dur_mins", "w",
                           {"median_stay_duration": 0.5}, "unique_agents", "total_duration_mins",
                           "mean_stay_duration")
    return out.select(F.col("file_date").alias("date"), code, name, "unique_agents",
                      "total_duration_mins", "mean_stay_duration", "median_stay_duration")


# ---------------------------------------------------------------- further reports

def leg_speed_by_mode(mlegs: DataFrame) -> DataFrame:
    """Per leg date and mode: weighted mean and median speed (km/h) of legs with a positive duration.

    Speed is the leg distance (metres) over its strict duration (seconds),
    times 3.6; legs without a finite distance are left out.
    """
    dist = F.col("leg_distance")
    ok = (F.col("leg_duration") > 0) & dist.isNotNull() & ~F.isnan(dist) & (F.abs(dist) < F.lit(float("inf"))) \
        & (F.col("weight") >= 1)
    legs = mlegs.where(ok).withColumn("speed_kmh", dist / F.col("leg_duration") * 3.6)
    out = W.weighted_stats(legs, ["leg_start_date", "leg_mode"], "speed_kmh", "weight",
                           {"median_speed_kmh": 0.5}, "persons", "_total", "mean_speed_kmh", rows_name="legs")
    return out.select("leg_start_date", "leg_mode", "legs", "persons", "mean_speed_kmh", "median_speed_kmh")


# Distance bands of a trip, in metres: label and upper bound (exclusive).
DISTANCE_BANDS = [("0-1km", 1000.0), ("1-5km", 5000.0), ("5-20km", 20000.0)]
LAST_BAND = "20km+"


def distance_band(col: str = "distance"):
    d = F.col(col)
    band = F.when(d.isNull() | F.isnan(d) | (d < 0), F.lit("unknown"))
    for label, upper in DISTANCE_BANDS:
        band = band.when(d < upper, F.lit(label))
    return band.otherwise(F.lit(LAST_BAND))


def trip_length_bands(mtrips: DataFrame) -> DataFrame:
    """Per local date and origin SA4: trips and persons by trip distance band."""
    t = mtrips.where(F.col("weight") >= 1)
    return t.groupBy("date", "origin_sa4", distance_band().alias("band")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("weight").cast("long")).alias("persons"))


def cell_status_by_sa2(zoned: DataFrame) -> DataFrame:
    """Per snapshot, SA2 and normalised status (trimmed, lower case): distinct cells and rows."""
    status = F.lower(trimmed(F.col("cell_status")))
    return zoned.groupBy("file_date", "sa2", status.alias("status")).agg(
        F.count_distinct("cgi").alias("cells"), F.count(F.lit(1)).alias("rows"))


def od_matrix_sa2(wtrips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Per local date and origin and destination SA2: weighted trips and persons.

    Each end takes the SA2 of its base unit (each distinct SA2 once, NULL
    when the unit is unknown); the hierarchy is a dimension joined by key.
    """
    sa2 = hierarchy.select(F.col("geo_hierarchy_base_id").alias("_unit"), "sa2").distinct()
    o = sa2.select(F.col("_unit").alias("_o"), F.col("sa2").alias("origin_sa2"))
    d = sa2.select(F.col("_unit").alias("_d"), F.col("sa2").alias("destination_sa2"))
    t = wtrips.select("startTimeConverted", "startGeoUnitId", "endGeoUnitId", "weight")
    t = t.join(o, t["startGeoUnitId"] == o["_o"], "left").join(d, F.col("endGeoUnitId") == d["_d"], "left")
    return t.groupBy(F.to_date("startTimeConverted").alias("date"), "origin_sa2", "destination_sa2").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("weight").cast("long")).alias("persons"))


def cell_coverage_gaps(cells: DataFrame, sa1_boundaries: DataFrame, snapshots: list[str],
                       cell_size: float = S.DEFAULT_CELL_SIZE) -> DataFrame:
    """SA1 zones that hold no in-service cell on a snapshot, one row per zone and snapshot.

    Each zone gathers the snapshots on which an in-service cell lies
    strictly inside it (at most one entry per snapshot); the snapshots it
    lacks are the gaps.  ``snapshots`` lists the snapshot dates compared.
    """
    layer = {"SA1_MAIN16": "sa1"}
    cover = S.zone_layer(sa1_boundaries, "geometry", layer, cell_size)
    c = C.with_coordinates(cells).where(F.lower(trimmed(F.col("cell_status"))) == "in service")
    c = c.select("file_date", "gda_94_longitude", "gda_94_latitude")
    inside = S.point_in_zone_join(c, cover, F.col("gda_94_longitude"), F.col("gda_94_latitude"), "inner",
                                  cell_size=cell_size)
    covered = inside.groupBy("sa1").agg(F.collect_set("file_date").alias("_have"))
    zones = sa1_boundaries.select(F.col("SA1_MAIN16").alias("sa1"), F.col("SA2_MAIN16").alias("sa2"),
                                  F.col("SA2_NAME16").alias("sa2_name"))
    every = F.array(*[F.lit(d) for d in sorted(snapshots)])
    out = zones.join(covered, "sa1", "left").select(
        "sa1", "sa2", "sa2_name",
        F.explode(F.array_except(every, F.coalesce(F.col("_have"), F.array().cast("array<string>")))).alias("file_date"))
    return out.select("file_date", "sa1", "sa2", "sa2_name")

"""Named queries over a folder of tables, one function of ``(spark, root)`` each.

``root`` holds one Parquet dataset per table (``trips.parquet``,
``agent_weights.parquet``, ...), every row carrying the ``file_date`` of
the daily directory it arrived in.  Daily and monthly jobs run over every
period present: the result equals the union of the per-period runs, with
the period column dropped.  State-scoped queries use state 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.digests import with_digests
from wayline.operators import cells as C
from wayline.operators import stays as ST
from wayline.operators import trips as T
from wayline.operators import weighted as W
from wayline.plans import activity as A
from wayline.plans import areas as AR
from wayline.plans import jobs as J
from wayline.plans import mobility as M
from wayline.plans import reports as RP
from wayline.sources.tables import table

STATE = "1"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return table(spark, root, name)


def _wtrips(spark: SparkSession, root: str) -> DataFrame:
    return J.weighted_trips(_t(spark, root, "trips"), _t(spark, root, "agent_weights"),
                            _t(spark, root, "geo_hierarchy"), state=STATE)


def _mlegs(spark: SparkSession, root: str) -> DataFrame:
    return J.multimodal_legs(_wtrips(spark, root))


def _monthly_legs(spark: SparkSession, root: str) -> DataFrame:
    return J.monthly_legs(_mlegs(spark, root))


def _leg_points(spark: SparkSession, root: str) -> DataFrame:
    return J.leg_points(_monthly_legs(spark, root))


def _digested_trips(spark: SparkSession, root: str) -> DataFrame:
    """Weighted trips where only the equality of nested columns counts."""
    trips = with_digests(_t(spark, root, "trips"))  # before the weights join, which shuffles them
    return J.weighted_trips(trips, _t(spark, root, "agent_weights"), _t(spark, root, "geo_hierarchy"), state=STATE)


def _monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    return J.monthly_trips(_digested_trips(spark, root))


def _trip_legs(spark: SparkSession, root: str) -> DataFrame:
    return J.trip_legs(_wtrips(spark, root))


def _cell_zones(spark: SparkSession, root: str) -> DataFrame:
    return J.cell_zones(_t(spark, root, "cell_inventory"), _t(spark, root, "sa1_boundaries"),
                        _t(spark, root, "suburb_boundaries"))


def _agent_days(spark: SparkSession, root: str) -> DataFrame:
    return ST.agent_daily_stay(ST.near_home_stays(_t(spark, root, "stays"), STATE))


# ---------------------------------------------------------------- jobs

def weighted_trips(spark: SparkSession, root: str) -> DataFrame:
    """Weighted trips touching state 1 with both ends' areas and local start time, every day."""
    return J.public(_wtrips(spark, root))


def trip_legs(spark: SparkSession, root: str) -> DataFrame:
    """Legs of all weighted trips, equal legs of a day merged, every day."""
    return J.public(_trip_legs(spark, root))


def multimodal_legs(spark: SparkSession, root: str) -> DataFrame:
    """Legs of multi-mode weighted trips with raw times and duration, every day."""
    return J.public(_mlegs(spark, root))


def day_trips_to_legs(spark: SparkSession, root: str) -> DataFrame:
    """Multi-mode legs of every day with the day they belong to."""
    return _mlegs(spark, root)


def single_mode_trips(spark: SparkSession, root: str) -> DataFrame:
    """Single-mode weighted trips, projected then distinct within each month."""
    return J.public(J.single_mode_trips(_wtrips(spark, root)))


def monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Weighted trips distinct within each month, then projected and dated."""
    return J.public(_monthly_trips(spark, root))


def monthly_legs(spark: SparkSession, root: str) -> DataFrame:
    """Multi-mode legs distinct within each month, endpoints as numbers."""
    return J.public(_monthly_legs(spark, root))


def leg_points(spark: SparkSession, root: str) -> DataFrame:
    """Monthly legs with start and end points."""
    return J.public(_leg_points(spark, root))


def leg_zones_sa4(spark: SparkSession, root: str) -> DataFrame:
    """Monthly legs with the SA4 zones holding both ends."""
    return J.public(J.leg_zones_sa4(_leg_points(spark, root), _t(spark, root, "sa4_zones")))


def leg_zones_sa1(spark: SparkSession, root: str) -> DataFrame:
    """Monthly legs with the SA1 zones holding both ends."""
    return J.public(J.leg_zones_sa1(_leg_points(spark, root), _t(spark, root, "sa1_zones")))


def month_legs_to_sa4(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables to zoned monthly legs (SA4) in one plan."""
    return leg_zones_sa4(spark, root)


def month_legs_to_sa1(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables to zoned monthly legs (SA1) in one plan."""
    return leg_zones_sa1(spark, root)


def cell_zones(spark: SparkSession, root: str) -> DataFrame:
    """Cell inventory rows with CGI, SA1, SA2, state and suburb, every snapshot."""
    return _cell_zones(spark, root)


def home_stay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily near-home stay statistics per home SA2 of state 1, every month."""
    return J.home_stay_stats(_t(spark, root, "stays"), _t(spark, root, "geo_hierarchy"), state=STATE)


def home_stay_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Daily near-home stay statistics whose median may be approximate (it is exact)."""
    return J.home_stay_median_approx(_t(spark, root, "stays"), _t(spark, root, "geo_hierarchy"), state=STATE)


def home_stay_stats_national(spark: SparkSession, root: str) -> DataFrame:
    """Daily near-home stay statistics per home SA2 for every state."""
    return J.home_stay_stats_national(_t(spark, root, "stays"), _t(spark, root, "geo_hierarchy"))


# ---------------------------------------------------------------- steps

def clean_weights(spark: SparkSession, root: str) -> DataFrame:
    return T.clean_weights(_t(spark, root, "agent_weights"))


def attach_weights(spark: SparkSession, root: str) -> DataFrame:
    return RP.attach_weights_view(_t(spark, root, "trips"), _t(spark, root, "agent_weights"))


def attach_od_areas(spark: SparkSession, root: str) -> DataFrame:
    return RP.attach_od_areas_view(_t(spark, root, "trips"), _t(spark, root, "geo_hierarchy"))


def trips_touching_state(spark: SparkSession, root: str) -> DataFrame:
    return RP.trips_touching_state_view(_t(spark, root, "trips"), _t(spark, root, "geo_hierarchy"), STATE)


def local_start_time(spark: SparkSession, root: str) -> DataFrame:
    return RP.local_start_time_view(_t(spark, root, "trips"), _t(spark, root, "geo_hierarchy"))


def trip_mode_branch(spark: SparkSession, root: str) -> DataFrame:
    return RP.trip_mode_branch(_t(spark, root, "trips"))


def leg_rows(spark: SparkSession, root: str) -> DataFrame:
    return RP.leg_rows(_t(spark, root, "trips"))


def route_segments(spark: SparkSession, root: str) -> DataFrame:
    return RP.route_segments(_t(spark, root, "trips"))


def route_leg_times(spark: SparkSession, root: str) -> DataFrame:
    return RP.route_leg_times(_t(spark, root, "trips"))


def leg_totals_unmerged(spark: SparkSession, root: str) -> DataFrame:
    return RP.leg_totals_unmerged(_t(spark, root, "trips"))


def near_home_stays(spark: SparkSession, root: str) -> DataFrame:
    return ST.near_home_stays(_t(spark, root, "stays"), STATE)


def agent_daily_stay(spark: SparkSession, root: str) -> DataFrame:
    return _agent_days(spark, root)


def expand_by_weight(spark: SparkSession, root: str) -> DataFrame:
    return W.expand_by_weight(_agent_days(spark, root), "w", "agent_id")


def weighted_stay_summary(spark: SparkSession, root: str) -> DataFrame:
    return RP.weighted_stay_summary(_agent_days(spark, root))


def weighted_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return RP.weighted_stay_quantiles(_agent_days(spark, root))


def point_in_zone_strict(spark: SparkSession, root: str) -> DataFrame:
    return RP.leg_start_points_in_zones(_t(spark, root, "trips"), _t(spark, root, "sa1_zones"))


def point_in_zone_boundary(spark: SparkSession, root: str) -> DataFrame:
    return RP.leg_start_points_in_zones(_t(spark, root, "trips"), _t(spark, root, "sa1_zones"),
                                        include_boundary=True)


def point_in_zone_left(spark: SparkSession, root: str) -> DataFrame:
    return RP.cells_in_suburbs(_t(spark, root, "cell_inventory"), _t(spark, root, "suburb_boundaries"))


def boundary_table(spark: SparkSession, root: str) -> DataFrame:
    return RP.boundary_table(_t(spark, root, "sa1_boundaries"))


def cell_cgi(spark: SparkSession, root: str) -> DataFrame:
    return RP.cell_cgi(_t(spark, root, "cell_inventory"))


# ---------------------------------------------------------------- reports

def cells_per_sa2(spark: SparkSession, root: str) -> DataFrame:
    return RP.cells_per_area(_cell_zones(spark, root), "sa2", "sa2_name")


def cells_per_suburb(spark: SparkSession, root: str) -> DataFrame:
    return RP.cells_per_area(_cell_zones(spark, root), "suburb_code", "suburb_name")


def cell_sa3_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return RP.cell_sa3_mismatch(_cell_zones(spark, root), _t(spark, root, "geo_hierarchy"))


def cell_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes between the first and the last snapshot present."""
    cells = _t(spark, root, "cell_inventory")
    first, last = cells.agg(F.min("file_date"), F.max("file_date")).first()
    return C.snapshot_changes(cells, first, last)


def agent_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return RP.agent_day_summary(_wtrips(spark, root))


def weighted_population_daily(spark: SparkSession, root: str) -> DataFrame:
    return RP.weighted_population_daily(T.clean_weights(_t(spark, root, "agent_weights")))


def unknown_area_trips(spark: SparkSession, root: str) -> DataFrame:
    return RP.unknown_area_trips(_t(spark, root, "trips"), _t(spark, root, "geo_hierarchy"))


def route_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return RP.route_quality_report(_t(spark, root, "trips"))


def zone_layer_agreement(spark: SparkSession, root: str) -> DataFrame:
    return RP.zone_layer_agreement(_leg_points(spark, root), _t(spark, root, "sa1_zones"),
                                   _t(spark, root, "sa4_zones"))


def weight_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return RP.weight_quality_report(_t(spark, root, "agent_weights"))


def trip_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    return RP.trip_duplicates_report(_t(spark, root, "trips"))


def od_matrix_sa4(spark: SparkSession, root: str) -> DataFrame:
    return RP.od_matrix(_monthly_trips(spark, root), "sa4")


def od_matrix_sa3(spark: SparkSession, root: str) -> DataFrame:
    return RP.od_matrix(_wtrips(spark, root), "sa3")


def mode_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return RP.mode_share_daily(_trip_legs(spark, root))


def link_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return RP.link_volume_daily(_trip_legs(spark, root))


def hourly_departures(spark: SparkSession, root: str) -> DataFrame:
    return RP.hourly_departures(_monthly_trips(spark, root))


def leg_od_sa1(spark: SparkSession, root: str) -> DataFrame:
    return RP.leg_od(J.leg_zones_sa1(_leg_points(spark, root), _t(spark, root, "sa1_zones")), "sa1")


def leg_od_sa4(spark: SparkSession, root: str) -> DataFrame:
    return RP.leg_od(J.leg_zones_sa4(_leg_points(spark, root), _t(spark, root, "sa4_zones")), "sa4")


def leg_duration_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return RP.leg_duration_by_mode(_monthly_legs(spark, root))


def leg_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return RP.leg_duration_quantiles(_monthly_legs(spark, root))


def trip_distance_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return RP.trip_distance_by_mode(_monthly_trips(spark, root))


def stay_stats_by_sa3(spark: SparkSession, root: str) -> DataFrame:
    return RP.stay_stats_by_area(_t(spark, root, "stays"), _t(spark, root, "geo_hierarchy"), "sa3", "sa3_name",
                                 state=STATE)


def stay_stats_by_gcc(spark: SparkSession, root: str) -> DataFrame:
    return RP.stay_stats_by_area(_t(spark, root, "stays"), _t(spark, root, "geo_hierarchy"), "gcc", "gcc_name",
                                 state=STATE)


def intrazonal_share(spark: SparkSession, root: str) -> DataFrame:
    return RP.intrazonal_share(_monthly_trips(spark, root))


def distinct_agents_approx(spark: SparkSession, root: str) -> DataFrame:
    return RP.distinct_agents_approx(_t(spark, root, "trips"), _t(spark, root, "geo_hierarchy"))


# ---------------------------------------------------------------- further reports

def leg_speed_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean and median leg speed per day and mode."""
    return RP.leg_speed_by_mode(_monthly_legs(spark, root))


def trip_length_bands(spark: SparkSession, root: str) -> DataFrame:
    """Weighted trips per day, origin SA4 and distance band."""
    return RP.trip_length_bands(_monthly_trips(spark, root))


def stay_stats_by_sa4(spark: SparkSession, root: str) -> DataFrame:
    """Daily near-home stay statistics per SA4 of state 1."""
    return RP.stay_stats_by_area(_t(spark, root, "stays"), _t(spark, root, "geo_hierarchy"), "sa4", "sa4_name",
                                 state=STATE)


def cell_status_by_sa2(spark: SparkSession, root: str) -> DataFrame:
    """Zoned cells per snapshot, SA2 and status."""
    return RP.cell_status_by_sa2(_cell_zones(spark, root))


def od_matrix_sa2(spark: SparkSession, root: str) -> DataFrame:
    """Daily origin-destination matrix of weighted trips between SA2 areas."""
    return RP.od_matrix_sa2(_wtrips(spark, root), _t(spark, root, "geo_hierarchy"))


def cell_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """SA1 zones without an in-service cell, per snapshot present."""
    cells = _t(spark, root, "cell_inventory")
    snapshots = [r[0] for r in cells.select("file_date").distinct().collect()]
    return RP.cell_coverage_gaps(cells, _t(spark, root, "sa1_boundaries"), snapshots)


# ---------------------------------------------------------------- areas

def sa1_suburb_overlap(spark: SparkSession, root: str) -> DataFrame:
    """The land that each SA1 and suburb share."""
    return AR.sa1_suburb_overlap(_t(spark, root, "sa1_boundaries"), _t(spark, root, "suburb_boundaries"))


# ---------------------------------------------------------------- activity

def home_tours(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's tours from home and back."""
    return A.home_tours(_t(spark, root, "trips"), _t(spark, root, "stays"), _t(spark, root, "geo_hierarchy"))


def hourly_population_by_sa2(spark: SparkSession, root: str) -> DataFrame:
    """People in each SA2 in every hour."""
    return A.hourly_population(_t(spark, root, "stays"), _t(spark, root, "sa1_boundaries"))


def site_catchment_daily(spark: SparkSession, root: str) -> DataFrame:
    """People nearest to each network site, per day."""
    return A.site_catchment(_t(spark, root, "stays"), _t(spark, root, "cell_inventory")).select(
        "file_date", "site_id", "snapshot", "agents", "persons", "farthest")


def work_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Workers per day, home and work SA2, and those who travelled to work."""
    return A.work_attendance(_t(spark, root, "stays"), _t(spark, root, "trips"), _t(spark, root, "geo_hierarchy"))


def workplace_access(spark: SparkSession, root: str) -> DataFrame:
    """Workplaces within 30 minutes of each SA2."""
    return A.workplace_access(_t(spark, root, "trips"), _t(spark, root, "stays"), _t(spark, root, "geo_hierarchy"))


def link_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Speeds on each link by mode, direction and hour."""
    return A.link_speed_profile(_t(spark, root, "trips"), _t(spark, root, "geo_hierarchy"))


def interchange_waits(spark: SparkSession, root: str) -> DataFrame:
    """Changes between modes of weighted trips, and the waits for them."""
    return A.interchange_waits(_wtrips(spark, root), _t(spark, root, "sa1_zones"))


# ---------------------------------------------------------------- planning and publication

def od_release(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flows between areas, none with fewer than ten travellers."""
    return M.od_release(_digested_trips(spark, root), _t(spark, root, "geo_hierarchy"))


def mobility_change_daily(spark: SparkSession, root: str) -> DataFrame:
    """Travel and time near home per day and SA4, against usual days."""
    return M.mobility_change(_digested_trips(spark, root), _t(spark, root, "stays"), _t(spark, root, "geo_hierarchy"),
                             _t(spark, root, "trips"), state=STATE)


def time_use_daily(spark: SparkSession, root: str) -> DataFrame:
    """How residents of each SA2 spend their day."""
    return M.time_use(_t(spark, root, "stays"), _t(spark, root, "trips"), _t(spark, root, "geo_hierarchy"), _t(spark, root, "sa1_boundaries"))


def cell_density_by_sa2(spark: SparkSession, root: str) -> DataFrame:
    """Cells in service per square degree of each SA2 and snapshot."""
    return M.cell_density(_t(spark, root, "cell_inventory"), _t(spark, root, "sa1_boundaries"))

"""Trip steps: cleaning weights, weighting trips, labelling both ends, localising times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.numbers import parse_decimal, truncate_to_int
from wayline.functions.timezones import local_time

# Hierarchy levels carried to each end of a trip, in output order.
OD_LEVELS = ["state", "gcc", "sa4", "sa3"]


def clean_weights(weights: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Expansion weights from text, truncated toward zero to whole persons.

    The text is trimmed and must be a decimal number (sign, fraction and
    exponent allowed: ``1e2`` is 100).  NULL, empty, non-numeric text, NaN,
    infinities and results of 0 (``0``, ``0.6``) are dropped; negatives are
    kept.  Repeated and conflicting rows are kept as they are.
    """
    w = truncate_to_int(parse_decimal(F.col(weight_col), allow_special=False))
    return (weights.select("agentId", "file_date", w.alias("weight"))
            .where(F.col("weight") != 0))


def attach_weights(trips: DataFrame, weights: DataFrame) -> DataFrame:
    """Inner equi-join of trips and cleaned weights on agent and day.

    A trip without a weight row vanishes; repeated weight rows multiply it.
    Both sides are large at scale, so Spark shuffles them on the two keys.
    """
    return trips.join(weights, ["agentId", "file_date"], "inner")


def with_role(hierarchy: DataFrame, prefix: str, levels: list[str] | None = None,
              key_name: str | None = None) -> DataFrame:
    """The hierarchy presented as one end of a trip: ``<prefix><level>`` columns."""
    levels = OD_LEVELS if levels is None else levels
    key_name = key_name or f"_{prefix}unit"
    return hierarchy.select(F.col("geo_hierarchy_base_id").alias(key_name),
                            *[F.col(lv).cast("string").alias(prefix + lv) for lv in levels])


def attach_od_areas(trips: DataFrame, hierarchy: DataFrame,
                    levels: list[str] | None = None,
                    start_col: str = "startGeoUnitId", end_col: str = "endGeoUnitId") -> DataFrame:
    """Two left equi-joins to the hierarchy: one for the start unit, one for the end unit.

    The hierarchy is a dimension (one row per base area); Spark broadcasts
    it when its measured size is under the broadcast threshold and
    shuffles otherwise.  Repeated hierarchy rows multiply trips, as a
    plain join does; an unmatched or NULL unit gives NULL areas.
    """
    origin = with_role(hierarchy, "origin_", levels)
    dest = with_role(hierarchy, "destination_", levels)
    out = trips.join(origin, trips[start_col] == origin["_origin_unit"], "left").drop("_origin_unit")
    out = out.join(dest, out[end_col] == dest["_destination_unit"], "left").drop("_destination_unit")
    return out


def trips_touching(df: DataFrame, state: str) -> DataFrame:
    """Trips whose origin or destination state is ``state``, even if the other end is NULL."""
    return df.where((F.col("origin_state") == state) | (F.col("destination_state") == state))


def mode_count(modes: str = "listOfModes"):
    """Entries of the mode list, repeats counted; 0 for NULL or empty.

    The NULL case is explicit because ``size(NULL)`` is -1 under legacy
    settings and NULL under ANSI.
    """
    return F.when(F.col(modes).isNull(), F.lit(0)).otherwise(F.size(F.col(modes)))


def single_mode(df: DataFrame) -> DataFrame:
    return df.where(mode_count() < 2)


def multi_mode(df: DataFrame) -> DataFrame:
    return df.where(mode_count() >= 2)


def split_by_mode_count(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(single-mode, multi-mode): every row falls in exactly one, NULL lists counting as empty."""
    return single_mode(df), multi_mode(df)


def with_local_start(df: DataFrame, ts_col: str = "startTime", state_col: str = "origin_state",
                     out_col: str = "startTimeConverted") -> DataFrame:
    """Adds the wall-clock start time in the zone of the origin state."""
    ts_type = df.schema[ts_col].dataType
    return df.withColumn(out_col, local_time(F.col(ts_col), F.col(state_col), ts_type=ts_type))


WEIGHTED_TRIP_COLUMNS = [
    "endGeoUnitId", "startGeoUnitId", "startTime", "endTime", "agentId", "distance",
    "listOfModes", "listOfLinks", "linksInfo", "dominantMode", "weight",
    "origin_state", "origin_gcc", "origin_sa4", "origin_sa3",
    "destination_state", "destination_gcc", "destination_sa4", "destination_sa3",
    "startTimeConverted",
]


def weighted_trips(trips: DataFrame, weights: DataFrame, hierarchy: DataFrame,
                   state: str = "1") -> DataFrame:
    """Trips of weighted agents touching ``state``, with both ends' areas and local start.

    ``weights`` is raw (text weights); the result keeps ``file_date`` as its
    last column so that daily and monthly steps can group within a period.
    The areas come first: they are lookups in a dimension, so the state
    filter runs before the one shuffle of this job (trips with weights) and
    trips of other states never cross the network.  The inner join with the
    weights commutes with the lookups and the filter, so the rows are those
    of joining the weights first.
    """
    t = trips_touching(attach_od_areas(trips, hierarchy), state)
    t = attach_weights(t, clean_weights(weights))
    t = with_local_start(t)
    return t.select(*WEIGHTED_TRIP_COLUMNS, "file_date")

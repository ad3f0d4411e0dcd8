"""Local wall-clock time of UTC instants by Australian state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# Time zone of each state code, as the trip jobs localise start times.
# State 8 (the capital territory) keeps Sydney time; any other code and
# NULL fall back to DEFAULT_TIME_ZONE.
STATE_TIME_ZONES = {
    "1": "Australia/Sydney",
    "2": "Australia/Melbourne",
    "3": "Australia/Brisbane",
    "4": "Australia/Adelaide",
    "5": "Australia/Perth",
    "6": "Australia/Hobart",
    "7": "Australia/Darwin",
    "8": "Australia/Sydney",
}
DEFAULT_TIME_ZONE = "Australia/Sydney"

# The epoch as a wall-clock reading; cast from text, which involves no time zone.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_wall_clock(ts: Column, ts_type: DataType | None = None) -> Column:
    """The UTC wall-clock reading of an instant, as timestamp_ntz.

    Works from the instant's epoch microseconds, so the session time zone
    plays no part.  A timestamp_ntz input is taken to be UTC already.
    """
    if isinstance(ts_type, TimestampNTZType):
        return ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def zone_of_state(state: Column, zones: dict[str, str] | None = None,
                  default: str = DEFAULT_TIME_ZONE) -> Column:
    """Time zone name for a state code column."""
    zones = STATE_TIME_ZONES if zones is None else zones
    lookup = F.create_map(*[x for k, v in zones.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(lookup, state.cast("string")), F.lit(default))


def local_time(ts: Column, state: Column, zones: dict[str, str] | None = None,
               default: str = DEFAULT_TIME_ZONE, ts_type: DataType | None = None) -> Column:
    """Wall-clock time of instant ``ts`` in the zone of ``state`` (timestamp_ntz).

    Daylight saving applies; when it ends, two instants map to one reading.
    """
    return F.convert_timezone(F.lit("UTC"), zone_of_state(state, zones, default),
                              utc_wall_clock(ts, ts_type))

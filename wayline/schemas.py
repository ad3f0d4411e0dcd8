"""Declared schemas and column checks for the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The 28 fields of a cell inventory file, in file order.
CELL_FIELDS = [
    "site_id", "site_name", "lac", "lga_name", "site_type", "gda_94_longitude",
    "gda_94_latitude", "technology", "band", "cell_sector_no", "cell_id", "cell_name",
    "sac_id", "sa3_code", "rnc_bsc", "cell_first_seen", "antenna_azimuth",
    "beam_width_horizontal", "beam_width_vertical", "antenna_electric_down_tilt",
    "antenna_mechanical_down_tilt", "antenna_height", "antenna_gain", "antenna_type",
    "cell_power", "feeder_length", "feeder_size", "cell_status",
]

TRIP_COLUMNS = [
    "agentId", "startGeoUnitId", "endGeoUnitId", "startTime", "endTime", "distance",
    "dominantMode", "listOfModes", "listOfLinks", "linksInfo", "file_date",
]
WEIGHT_COLUMNS = ["agentId", "weight", "file_date"]
STAY_COLUMNS = ["agent_id", "home_sa2", "work_sa2", "stay_dur_mins", "w",
                "distance_from_home_1000", "file_date"]
HIERARCHY_COLUMNS = ["geo_hierarchy_base_id", "state", "gcc", "sa4", "sa3", "sa2",
                     "sa2_name", "sa3_name", "sa4_name", "gcc_name"]


def require(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    """Fail early, naming the table, when required columns are missing.

    Names are matched without regard to case, as Spark resolves them.
    """
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; it has {df.columns}")
    return df

"""Stay steps: near-home stays of a state, agent-day totals and area names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.numbers import truncate_to_int

NEAR_HOME_FLAG = "distance_from_home_1000"
HOME_CATEGORY = "1km within home_sa2"


def starts_with_state(col: str, state: str):
    return F.substring(F.col(col), 1, 1) == state


def in_state(df: DataFrame, code: str, state: str) -> DataFrame:
    """Rows whose area code ``code`` starts with the state digit."""
    return df.where(starts_with_state(code, state))


def near_home_stays(stays: DataFrame, state: str = "1", month: str | None = None) -> DataFrame:
    """Stays flagged within 1 km of home whose home or work SA2 lies in ``state``.

    The weight is truncated toward zero to an integer (0.6 gives 0, NULL
    stays NULL).  With ``month``, only files of that month are kept.
    """
    s = stays
    if month is not None:
        s = s.where(F.col("file_date").startswith(month))
    s = s.where((F.col(NEAR_HOME_FLAG) == F.lit(True))
                & (starts_with_state("home_sa2", state) | starts_with_state("work_sa2", state)))
    return s.select("file_date", "agent_id", "home_sa2", "work_sa2", "stay_dur_mins",
                    truncate_to_int(F.col("w")).alias("w"))


def near_home_stays_any_state(stays: DataFrame, month: str | None = None) -> DataFrame:
    """Near-home stays whose home SA2 is known, for every state at once.

    For the home state of a stay the home-or-work test always passes, so
    this equals the union over states of the state-by-state selection,
    each agent-day counted under its home state.
    """
    s = stays
    if month is not None:
        s = s.where(F.col("file_date").startswith(month))
    s = s.where((F.col(NEAR_HOME_FLAG) == F.lit(True)) & F.col("home_sa2").isNotNull())
    return s.select("file_date", "agent_id", "home_sa2", "work_sa2", "stay_dur_mins",
                    truncate_to_int(F.col("w")).alias("w"))


def agent_daily_stay(near: DataFrame) -> DataFrame:
    """Per day, agent and home SA2 (NULL a group): largest weight and summed minutes."""
    return (near.groupBy("file_date", "agent_id", "home_sa2")
            .agg(F.max("w").alias("w"), F.sum("stay_dur_mins").alias("stay_dur_mins")))


def home_agent_days(stays: DataFrame, state: str = "1", month: str | None = None) -> DataFrame:
    """Agent-days of ``state`` that count in the stay statistics: weight at least 1, home in the state."""
    days = agent_daily_stay(near_home_stays(stays, state, month))
    return in_state(days.where(F.col("w") >= 1), "home_sa2", state)


def sa2_names(hierarchy: DataFrame) -> DataFrame:
    """Distinct SA2 codes with their names and those of their ancestors."""
    return hierarchy.select(F.col("sa2").alias("home_sa2"), "sa2_name", "sa3_name",
                            "sa4_name", "gcc_name").distinct()


def attach_area_names(df: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Inner join to the distinct SA2 names: unknown SA2s drop, two spellings give two rows."""
    return df.join(sa2_names(hierarchy), "home_sa2", "inner")

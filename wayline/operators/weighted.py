"""Statistics of rows that each stand for ``w`` persons.

The weighted count, sum, mean and lower quantiles equal those of the rows
repeated ``w`` times, but are computed from a weighted histogram (one row
per group and distinct value), so rows never multiply.  Quantiles need the
values of a group in order.  A group may hold a large share of all rows, so
its values are dealt into ranges first, and each range is ordered by itself.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How many ranges of values there are for each factor of e: a range spans 0.4 % of its values.
RANGES_PER_FOLD = 256


def expand_by_weight(df: DataFrame, weight: str = "w", id_col: str = "agent_id") -> DataFrame:
    """Each row repeated ``w`` times with ``dup_id`` 1..w and ``new_id = <id>_<dup_id>``.

    A NULL weight or one below 1 gives no row.  This is the literal form of
    a weighted statistic; the functions below avoid it.
    """
    w = F.col(weight)
    out = df.withColumn("dup_id", F.explode(F.when(w >= 1, F.sequence(F.lit(1), w.cast("int")))))
    return out.withColumn("new_id", F.concat(F.col(id_col), F.lit("_"), F.col("dup_id").cast("string")))


def _fraction(p: float) -> tuple[int, int]:
    f = Fraction(str(p))
    if not 0 < f <= 1:
        raise ValueError(f"quantile level must lie in (0, 1], got {p}")
    return f.numerator, f.denominator


def weighted_histogram(df: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Rows with ``weight >= 1`` summed to one row per group and value (NULL values kept).

    The last condition always holds. It makes every use of the histogram need
    both sums, so that Spark finds all uses alike and computes it once.
    """
    return (df.where(F.col(weight) >= 1)
            .groupBy(*keys, value).agg(F.sum(F.col(weight).cast("long")).alias("_w"),
                                       F.count(F.lit(1)).alias("_rows"))
            .where((F.col("_w") > 0) & (F.col("_rows") > 0)))


def value_range(value: Column) -> Column:
    """The range of values that ``value`` falls into; a greater value never has a lower one."""
    v = value.cast("double")
    size = F.least(F.abs(v), F.lit(1e300))
    return F.when(F.isnan(v), F.lit(1 << 30)).otherwise(F.signum(v).cast("int") * F.floor(F.log1p(size) * RANGES_PER_FOLD).cast("int"))


def _with_running_weight(h: DataFrame, value: str, weight: Column) -> DataFrame:
    """Adds ``_cum``, the group's weight at or below each value, and ``_tot``, its whole weight.

    ``h`` has one row per group ``_key`` and value. Each range of values is
    ordered by itself and adds to the weight of all ranges below it.
    """
    dealt = h.withColumn("_range", F.coalesce(value_range(F.col(value)), F.lit(-(1 << 30))))
    ranges = Window.partitionBy("_key")
    before = ranges.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (dealt.groupBy("_key", "_range").agg(F.sum(weight).alias("_in"))
            .select("_key", "_range", F.coalesce(F.sum("_in").over(before), F.lit(0)).alias("_before"),
                    F.sum("_in").over(ranges).alias("_tot")))
    running = (Window.partitionBy("_key", "_range").orderBy(F.col(value).asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, 0))
    return dealt.join(sums, ["_key", "_range"]).withColumn("_cum", F.col("_before") + F.sum(weight).over(running))


def weighted_stats(df: DataFrame, keys: list[str], value: str, weight: str,
                   quantiles: dict[str, float] | None = None, count_name: str = "unique_agents",
                   total_name: str = "total", mean_name: str = "mean",
                   rows_name: str | None = None) -> DataFrame:
    """Per group: Σw, Σw·x and their mean over non-NULL x, and exact lower weighted quantiles.

    ``quantiles`` maps output names to levels p; each is the least observed
    x whose weight at or below it reaches p·Σw (compared in integers, so the
    test is exact).  Rows with a weight below 1 or NULL are ignored; NULL
    values count in Σw but not in the total, mean or quantiles.  With
    ``rows_name``, the number of input rows of each group is added.
    """
    quantiles = quantiles or {}
    # As a struct, keys with NULLs are equal in joins too.
    h = weighted_histogram(df, keys, value, weight).select(F.struct(*keys).alias("_key"), value, "_w", "_rows")
    v, w = F.col(value), F.col("_w")
    wv = F.when(v.isNotNull(), w)
    cols = {}
    if quantiles:
        h = _with_running_weight(h, value, wv)
        for name, p in quantiles.items():
            num, den = _fraction(p)
            reached = v.isNotNull() & (F.col("_cum") * den >= F.col("_tot") * num)
            cols[name] = F.min(F.when(reached, v))
    total = F.sum(F.when(v.isNotNull(), w * v))
    agg = [F.sum(w).cast("long").alias(count_name), total.alias(total_name),
           F.try_divide(total, F.sum(wv)).alias(mean_name)]
    agg += [c.alias(n) for n, c in cols.items()]
    names = [count_name, total_name, mean_name, *cols, rows_name]
    if rows_name:
        agg.append(F.sum("_rows").alias(rows_name))
    return h.groupBy("_key").agg(*agg).select("_key.*", *[c for c in names if c])


def weighted_quantiles(df: DataFrame, keys: list[str], value: str, weight: str,
                       quantiles: dict[str, float]) -> DataFrame:
    """Only the exact lower weighted quantiles; groups without values are absent."""
    present = df.where(F.col(value).isNotNull())
    out = weighted_stats(present, keys, value, weight, quantiles, "_n", "_t", "_m")
    return out.select(*keys, *quantiles.keys())


def sketch_median_of_replicas(df: DataFrame, keys: list[str], value: str, weight: str,
                              id_col: str, accuracy: int = 10000) -> DataFrame:
    """Median by Spark's ``percentile_approx`` over the rows repeated by weight.

    The sketch guarantees a rank error of at most n / accuracy for n
    replica rows.  It multiplies rows by their weight before the shuffle,
    so :func:`weighted_stats` is the scalable form of the same figure.
    """
    rep = expand_by_weight(df.where(F.col(value).isNotNull()), weight, id_col)
    return rep.groupBy(*keys).agg(F.percentile_approx(value, 0.5, accuracy).alias("_median"))


def weighted_summary(df: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Per group: ``count`` (Σw), ``total`` (Σw·x over non-NULL x) and ``mean``."""
    return weighted_stats(df, keys, value, weight, None, "count", "total", "mean")


def weighted_quantile(df: DataFrame, keys: list[str], value: str, weight: str, p: float = 0.5,
                      name: str = "quantile") -> DataFrame:
    """Per group: the exact lower weighted ``p`` quantile of ``value``."""
    return weighted_quantiles(df, keys, value, weight, {name: p})

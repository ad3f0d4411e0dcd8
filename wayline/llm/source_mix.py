"""Mixing sources to target weights by entropy balancing.

Each source gets a number of words to give. Among all document rates that
meet it, those closest to 1 in relative entropy are exponential in the
document's length, ``exp(a * words)``, up to the most copies allowed. The
convex dual has one unknown ``a`` for each source, and Newton's method finds
it for all sources in parallel from a table of length classes. Rates are then
rounded into whole copies, and what one class rounds away the next makes up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayline.llm.stored import stored

NEWTON_STEPS = 60
_HASH_BUCKET_BITS = 10


def word_count(text: str | Column) -> Column:
    """The number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _length_class(size: str) -> Column:
    """Exact up to 63 words, then 32 classes for each doubling: under 2000 classes for any length."""
    shift = F.greatest(F.length(F.bin(size)) - 6, F.lit(0))
    return (shift * 32 + F.floor(F.col(size) / F.pow(F.lit(2.0), shift))).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target``: how much each source gives to a mix of the same total size.

    ``sizes`` has ``source`` and ``source_size``, one row for each source.
    Sources in code point order, NULL last, have ``weights`` in turn and share
    the total by them. None gives more than ``most_copies`` times its size;
    what is left over is shared by weight among the others, until all fit.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 ((F.row_number().over(every) - 1) % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(most_copies))
    # Sources fill up in the order of cap to weight. What the rest gets for a unit of weight grows with every
    # source that is full and falls if one that is not is counted as full, so its greatest value is the right one.
    order = Window.orderBy(cap / F.col("w"), F.col("source").asc_nulls_last())
    upto, onward = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(whole) - F.sum(cap).over(upto) + cap) / F.sum("w").over(onward)
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", F.least(cap, F.col("w") * F.col("level")).alias("target")))


def _tilt(most: float) -> Column:
    """The exponent ``a`` of a source with length classes ``classes`` (``z``: relative length, ``x``: words), by
    Newton's method, which halves its bracket instead where a step would leave it."""
    def step(s: Column, _: Column) -> Column:
        def add(t: Column, c: Column) -> Column:
            rate = F.exp(F.least(s["a"] * c["z"], F.lit(50.0)))
            free = rate < most
            return F.struct((t["g"] + c["x"] * F.least(rate, F.lit(most))).alias("g"),
                            (t["d"] + F.when(free, c["x"] * c["z"] * rate).otherwise(0.0)).alias("d"))
        found = F.aggregate("classes", F.struct(F.lit(0.0).alias("g"), F.lit(0.0).alias("d")), add)

        def move(t: Column) -> Column:
            over = t["g"] > F.col("target")
            low, high = F.when(over, s["low"]).otherwise(s["a"]), F.when(over, s["a"]).otherwise(s["high"])
            newton = s["a"] - F.try_divide(t["g"] - F.col("target"), t["d"])
            return F.struct(low.alias("low"), high.alias("high"),
                            F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("a"))
        return F.transform(F.array(found), move)[0]

    least = F.array_min(F.transform("classes", lambda c: c["z"]))
    start = F.struct((F.least(F.ln(F.col("target") / F.col("source_size")), F.lit(0.0)) / least).alias("low"),
                     (F.ln(F.lit(most)) / least).alias("high"), F.lit(0.0).alias("a"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step, lambda s: s["a"])


def _copies(most: float) -> Column:
    """Whole copies for each class, longest first; words rounded away are made up by the classes that follow."""
    def add(s: Column, c: Column) -> Column:
        rate = F.least(F.exp(F.least(F.col("a") * c["z"], F.lit(50.0))), F.lit(most))
        mean = c["x"] / c["n"]
        wanted = s["left"] + c["x"] * rate
        copies = F.greatest(F.lit(0.0), F.least(F.round(wanted / mean), c["n"] * most))
        return F.transform(F.array(copies), lambda m: F.struct(
            (wanted - m * mean).alias("left"),
            F.concat(s["made"], F.array(F.struct(c["k"].alias("k"), c["n"].alias("n"), m.cast("long").alias("copies")))).alias("made")))[0]
    start = F.struct(F.lit(0.0).alias("left"), F.expr("cast(array() as array<struct<k:int,n:bigint,copies:bigint>>)").alias("made"))
    return F.aggregate(F.reverse("classes"), start, add, lambda s: s["made"])


def _plan(sized: DataFrame, weights: Sequence[float], most_copies: int) -> tuple[DataFrame, DataFrame]:
    """For each source and length class, the copies of all its documents (``base``) and up to which hash one
    more (``cut``); and the sources' targets."""
    most = float(most_copies)
    classes = sized.where("size > 0").groupBy("source", "k").agg(F.count("*").alias("n"), F.sum("size").cast("double").alias("x"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("docs"))
    by_source = classes.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("k", "n", "x"))).alias("classes"))
    targets = source_targets(sizes.select("source", "source_size"), weights, most_copies)
    solved = (by_source.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")).join(sizes.alias("s"), F.expr("c.source <=> s.source"))
              .selectExpr("t.source", "t.source_size", "t.target", """transform(c.classes, c -> named_struct('k', c.k, 'n', c.n, 'x', c.x,
                           'z', c.x / c.n * s.docs / s.source_size)) as classes""")
              .withColumn("a", _tilt(most)).select("source", "source_size", "target", F.explode(_copies(most)).alias("c"))
              .selectExpr("source", "c.k", "c.copies div c.n as base", "c.copies % c.n as more"))
    solved = stored(solved)

    # The documents with the lowest hashes get one more copy. The last of them is found by counts of
    # hash ranges first, and then by order within one range.
    keyed = sized.where("size > 0").withColumn("b", F.shiftright("h", 64 - _HASH_BUCKET_BITS))
    ranges = keyed.groupBy("source", "k", "b").agg(F.count("*").alias("m"))
    upto = Window.partitionBy("source", "k").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    edge = (ranges.withColumn("upto", F.sum("m").over(upto)).alias("r")
            .join(solved.where("more > 0").alias("p"), F.expr("r.source <=> p.source and r.k = p.k and p.more > r.upto - r.m and p.more <= r.upto"))
            .selectExpr("r.source", "r.k", "r.b", "p.more - r.upto + r.m as nth"))
    cuts = (keyed.alias("d").join(edge.alias("e"), F.expr("d.source <=> e.source and d.k = e.k and d.b = e.b"))
            .selectExpr("e.source", "e.k", "d.h", "e.nth", "row_number() over (partition by e.source, e.k order by d.h) as i")
            .where("i = nth"))
    return (solved.alias("p").join(cuts.alias("c"), F.expr("p.source <=> c.source and p.k = c.k"), "left")
            .selectExpr("p.source", "p.k", "p.base", "c.h as cut"), targets)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return (docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"))
            .withColumns({"k": _length_class("size"), "h": F.xxhash64(F.col("id").cast("string"))}))


_COPIES = "case when d.size = 0 then 1 else p.base + if(d.h <= p.cut, 1, 0) end"


def mix_sizes(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3, id_col: str = "doc_id",
              text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How much of each document a mix of the same total size takes.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (of its
    source, see :func:`source_targets`), ``copies`` and ``taken`` (words, with
    repeats). Depends on the table alone, so a rerun gives the same mix.

    * NULL, empty and blank texts have size 0, one copy and nothing to take.
    * NULL is a source of its own. Rows that repeat an id get equal copies.
    * Other columns are not read. An empty table gives an empty result.
    """
    sized = stored(_sized(docs, id_col, text_col, source_col))
    plan, targets = _plan(sized, weights, most_copies)
    return (sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.k = p.k"), "left")
            .join(targets.alias("t"), F.expr("d.source <=> t.source"))
            .selectExpr(f"d.id as `{id_col}`", "d.size", "t.source_size", "t.target", f"{_COPIES} as copies", f"d.size * ({_COPIES}) as taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sizes` says, with its columns as they are."""
    plan, _ = _plan(stored(_sized(docs, id_col, text_col, source_col)), weights, most_copies)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    whole = (docs.select(row.alias("row"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"),
                         F.xxhash64(F.col(id_col).cast("string")).alias("h")).withColumn("k", _length_class("size")))
    return (whole.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.k = p.k"), "left")
            .selectExpr("d.row", f"explode(array_repeat(0, cast({_COPIES} as int))) as copy").select("row.*"))

"""URL verdicts by rules, and by boosted trees where no rule fits.

The URLs that rules decide are the labelled examples. Gradient-boosted trees
over lexical measures of a URL, and over how URLs that share a part with it
were judged, learn from them and judge the rest.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wayline.llm.shipped import map_arrow
from wayline.llm.stored import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules (``verdict``, ``host/path``) that fit ``host`` and ``path``, as a struct, or NULL.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    def fit(verdict: str, rule: str) -> Column:
        host, slash, rest = rule.partition("/")
        right = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + rest))
        return F.when(right, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return F.array_max(F.array(*[fit(*r) for r in rules]))


def _parts() -> dict[str, Column]:
    """Parts of a URL whose earlier verdicts are evidence for it."""
    return {"top": F.substring_index("host", ".", -1), "site": F.substring_index("host", ".", -2), "section": F.regexp_extract("path", "^/([^/]*)/", 1)}


#: Evidence counts as if so many more URLs with the part were known, half of them blocked.
_DOUBT = 4


def _with_evidence(urls: DataFrame, ruled: DataFrame) -> DataFrame:
    """Adds ``evidence``: for each part of a URL, the share of blocked ones among all ruled URLs with that part.

    ``urls`` with a ``label`` are ruled themselves and don't count for themselves.
    """
    parts = _parts()
    own = F.when(F.col("label").isNotNull(), 1).otherwise(0)
    for name, part in parts.items():
        seen = ruled.groupBy(part.alias(name)).agg(F.count("*").alias("n"), F.count_if(F.col("by.verdict") == "block").alias("blocked"))
        share = (F.coalesce("blocked", F.lit(0)) - F.coalesce("label", F.lit(0)) + _DOUBT / 2) / (F.coalesce("n", F.lit(0)) - own + _DOUBT)
        urls = urls.withColumn(name, part).join(seen, name, "left").withColumn(name, share).drop("n", "blocked")
    return urls.withColumn("evidence", F.array(*parts)).drop(*parts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Appends lexical measures of each URL as ``x``."""
    def one(url: str, host: str, path: str) -> list[float]:
        size = max(len(url), 1)
        entropy = -sum(n / size * math.log2(n / size) for n in Counter(url).values())
        query = url.partition("?")[2].partition("#")[0]
        return [len(url), len(host), len(path), host.count("."), host.count("-"), path.count("/"), sum(c.isdigit() for c in url) / size,
                entropy, len(query.split("&")) if query else 0, float(url.startswith("https"))]
    for batch in batches:
        texts = [batch.column(c).to_pylist() for c in ("url", "host", "path")]
        x = [one(url or "", host, path) for url, host, path in zip(*texts, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(x, pa.list_(pa.float64()))], [*batch.schema.names, "x"])


def _measured(urls: DataFrame, ruled: DataFrame) -> DataFrame:
    rows = _with_evidence(urls, ruled)
    return map_arrow(rows, _measure, StructType([*rows.schema.fields, StructField("x", ArrayType(DoubleType()))])).withColumn(
        "x", array_to_vector(F.concat("x", "evidence")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               sample_rows: int = 10_000, trees: int = 20) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_score`` for each row.

    ``rules`` is a short list of (``allow`` or ``block``, ``host/path``); the
    longest that fits decides, and ``block_score`` is NULL there. The trees are
    fitted on at most ``sample_rows`` URLs of each verdict, in hash order of
    their ids; the verdicts known for parts of a URL are counted over all URLs
    that a rule decides. Each split of a tree chooses among a third of the
    measures, so that no single one decides alone. Without examples of both
    verdicts all other URLs get the verdict that has examples, or allow.

    * NULL and a text without ``://`` have an empty host and path.
    * Rows that repeat an id each get a row. Other columns are not read.
    * An empty table gives an empty result.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns({"host": url_host("url"), "path": url_path("url")})
    judged = urls.withColumn("by", matching_rule(rules))
    ruled, open_ = judged.where("by is not null"), judged.where("by is null").drop("by")
    examples = [ruled.where(F.col("by.verdict") == v).orderBy(F.xxhash64("id", "url"), "id", "url").limit(sample_rows) for v in ("block", "allow")]
    sample = stored(examples[0].union(examples[1]).select("id", "url", "host", "path", F.expr("int(by.verdict = 'block')").alias("label")))
    known = [r.label for r in sample.select("label").distinct().collect()]

    if len(known) < 2:
        score = F.lit(float(known == [1]))
    else:
        model = GBTClassifier(featuresCol="x", labelCol="label", maxIter=trees, maxDepth=3, stepSize=0.2, featureSubsetStrategy="onethird", seed=7).fit(
            _measured(sample, ruled).select("x", "label").coalesce(2))
        open_ = model.transform(_measured(open_.withColumn("label", F.lit(None).cast("int")), ruled))
        score = F.element_at(vector_to_array("probability"), 2)
    decided = ruled.select("id", "host", "path", "by.rule", "by.verdict", F.lit(None).cast("double").alias("block_score"))
    open_ = open_.select("id", "host", "path", F.lit(None).cast("string").alias("rule"),
                         F.when(score >= 0.5, "block").otherwise("allow").alias("verdict"), score.alias("block_score"))
    return decided.union(open_).withColumnRenamed("id", id_col)

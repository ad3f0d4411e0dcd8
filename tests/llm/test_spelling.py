"""Spelling variants of words made up for the tests, against a comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wayline.llm import spelling


def _near(a, b):
    """Whether exactly one inserted, deleted or replaced code point tells two different words apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(words, least_letters, least_count, ratio):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= least_letters).items() if c >= least_count}
    near = {w: [o for o in n if _near(w, o)] for w in n}
    form = {w: min(o, key=lambda x: (-n[x], x)) for w, o in near.items() if o}
    form = {w: o for w, o in form.items() if n[o] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("letters,ratio,parts", [("ab", 3, 8), ("abé", 2, 1), ("aB日", 10, 20)])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters, ratio, parts):
    r = random.Random(letters)
    words = ["".join(r.choice(letters) for _ in range(r.randint(3, 7))) for _ in range(400)]
    words = [w for w in words for _ in range(int(r.paretovariate(0.5)) % 200)] + [None, "", "a", "a" * 3000, "a" * 3000, "a" * 2999, "a" * 2999]
    df = spark.createDataFrame([(w, 1, 2) for w in words], "word string, id int, n int").repartition(parts)
    got = {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in spelling.spelling_variants(df, least_letters=4, ratio=ratio).collect()}
    assert got == _expected(words, 4, 2, ratio)
    assert any(v[0] and v[1] != v[0] for v in got.values()) or ratio > 3


def test_words_of_a_text(spark):
    df = spark.createDataFrame([("Das Haus, ÄRGER-été x1Y",), (None,), ("",), ("日本",)], "text string")
    assert [r[0] for r in df.select(spelling.words_in(F.col("text"))).collect()] == [["das", "haus", "Ärger", "été", "x", "y"], None, [], []]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []

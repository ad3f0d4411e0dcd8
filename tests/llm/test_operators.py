"""Corpus operators on small rows made up for the tests, odd ones included."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wayline.llm import bpe_tree, components, embedding_dedup, exact_search, learning, ngram_join, quality, sharding, source_mix, token_files
from wayline.llm import toxicity, url_filter

DOCS = "doc_id long, text string, source string, mark string"
WORDS = "the of and river stone cloud market window paper signal orange table winter garden engine".split()


def _text(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, NULLs, blanks, one long text, and columns named like internal ones."""
    base = _text(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base.upper(), " ".join(near), None, "", " \t\n", "one", "ONE", "two words", "日本 é <|endoftext|> 'll  x", _text(2, 30_000)]
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 4}", "same") for i, t in enumerate(texts)]
    rows += [(100 + i, _text(100 + i, 5 + i), f"s{i % 3}", None) for i in range(60)]
    return (spark.createDataFrame(rows, DOCS).withColumns({c: F.lit(1) for c in ("id", "h", "k", "size", "copies", "row")}))


def _shingles(text, k):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def _least_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("k,num", [(4, 85), (5, 80), (1, 60)])
def test_similar_texts_equal_brute_force(docs, k, num):
    sets = {r.doc_id: _shingles(r.text, k) for r in docs.collect()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])
             and sets[b]]
    expected = _least_reachable(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_text_groups(docs, k=k, similarity=(num, 100)).collect()}
    assert got == {d: (len(sets[d]), expected[d]) for d in sets}


def test_one_document_of_each_group_stays_with_its_columns(docs):
    kept = ngram_join.keep_one_of_each_group(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 4, 5, 6} <= set(ids) and not {1, 2, 7} & set(ids)


def test_texts_that_share_an_id_are_grouped_by_their_own_text(spark):
    """Made-up documents: one id stands for a near copy and for a text of its own, another for two near copies."""
    first, other = _text(1, 120), _text(2, 120)
    rows = [(3, first), (5, first + " more"), (5, other), (7, _text(3, 120)), (7, _text(3, 120) + " more")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r)[::2] for r in ngram_join.similar_text_groups(df).collect()) == [(3, 3), (5, 3), (5, 5), (7, 7), (7, 7)]
    kept = [tuple(r) for r in ngram_join.keep_one_of_each_group(df).collect()]
    assert sorted(r[0] for r in kept) == [3, 5, 7] and {(3, first), (5, other)} <= set(kept)


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 80)] + [(90, 90), (91, 92), (92, 91)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in _least_reachable({x for e in links for x in e}, links).items() if n != 90}


def test_shards(docs):
    weights = [1.0, 2.0, 0.0, 1.0]
    rows = sharding.shard_slots(docs.union(docs.where("doc_id < 3")), weights).collect()
    assert len(rows) == 74 and not any(r.shard == 2 for r in rows)
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    for s in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    text = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(text[r.doc_id]) + 1, zlib.crc32(text[r.doc_id])) for r in rows)


def test_mix_meets_targets(docs):
    rows = source_mix.mix_sizes(docs).collect()
    text = {r.doc_id: (r.text, r.source) for r in docs.collect()}
    given = {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id][0] or "")) and r.taken <= 3 * r.size
        given.setdefault((text[r.doc_id][1], r.source_size, r.target), []).append(r.taken)
    assert abs(sum(t for _, _, t in given) - sum(n for _, n, _ in given)) < 1e-6 * sum(n for _, n, _ in given)
    for (_, size, target), taken in given.items():
        assert target <= 3 * size + 1e-6
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_vectors_equal_brute_force(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(40, 8))
    x = np.concatenate((base, base[:20] + r.normal(size=(20, 8)) * 0.05, np.repeat(base[:1], 5, axis=0)))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 0), (103, [None] * 8, 0), (150, base[3].tolist(), 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rep int")
    x, ids = np.concatenate((x, base[3:4])), np.array([*range(len(x)), 150])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = _least_reachable([r[0] for r in rows], [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(near), strict=True)])
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df, cell_rows=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert [got[int(i)].n_links for i in ids] == (near.sum(axis=1) - 1).tolist() and got[101].n_links == 0

    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in exact_search.top_inner_products(df, df.where("vec_id % 50 = 0")).collect()}
    whole = np.floor(x * 256).astype(np.int64)
    for q in (0, 50, 150):
        score = whole @ whole[list(ids).index(q)]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(ids[i], score[i]) for i in best]


def test_near_vectors_that_differ_in_one_direction_are_found_across_cells(spark):
    base = np.random.default_rng(8).normal(size=(1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = base.copy()
    near[:, 0] += np.where(base[:, 0] > 0, -1, 1) * 0.31
    x = np.concatenate((base, near))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicate_vectors(df, cell_rows=8).agg({"n_links": "sum"}).first()[0]
    assert found == (unit @ unit.T >= 0.95).sum() - len(x)


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    token_files.write_token_files(docs, f"{tmp_path}/t", file)
    got, start, tokenizer = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("doc_id").collect(), 0, Tokenizer.from_file(file)
    for r, d in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (d.doc_id, start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4


def test_a_block_decodes_from_its_checkpoints_and_notices_damage():
    ids = np.random.default_rng(1).zipf(1.3, 60_000).clip(0, 5000).astype(np.uint32)
    table = token_files.frequency_table(np.bincount(ids))
    block = token_files.encode_block(ids, table) | {"doc_ids": [1], "sizes": [len(ids)]}
    assert (token_files.decode_block(block, table) == ids).all()
    assert (token_files.decode_block(block, table, first=50_001, last=50_100) == ids[50_001:50_100]).all()
    with pytest.raises(ValueError):
        token_files.decode_block(block | {"checksum": block["checksum"] ^ 1}, table)


def test_tree_encoding_equals_the_tokenizer(docs):
    from tokenizers import Tokenizer
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    unsplit = docs.sparkSession.createDataFrame([(900, "looloololo" * 900, None), (901, "!'s" * 700, None)], "doc_id long, text string, source string")
    for part in (64, 8192):
        for r in bpe_tree.encode_texts(docs.select("doc_id", "text", "source").union(unsplit), file, part_bytes=part).join(
                docs.select("doc_id", "text").union(unsplit.select("doc_id", "text")), "doc_id").collect():
            ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
            assert (r.ids, r.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))
            assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def _labelled(spark, bad):
    """Made-up prose, every fifth text spoilt by ``bad``."""
    rows = [(i, bad(_text(i, 40 + i % 60)) if i % 5 == 0 else _text(i, 40 + i % 60)) for i in range(600)]
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame([(i, int(i % 5 != 0), int(i % 5 == 0)) for i in range(0, 600) if i % 3], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("fit,score,bad,good_is", [
    (quality.quality_scorer, quality.quality_scores, lambda t: t.upper().replace(" ", "!! "), 1),
    (toxicity.toxicity_scorer, toxicity.toxicity_scores, lambda t: t + " you zorkling idiot", 0)])
def test_classifiers_on_held_out_texts(spark, fit, score, bad, good_is):
    df, labels = _labelled(spark, bad)
    scorer = fit(df, labels)
    right = [(r.score >= 0.5) == (good_is == (r.doc_id % 5 != 0)) for r in score(df, scorer).collect() if r.doc_id % 3 == 0]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score(odd, scorer).collect())
    assert learning.rows_with(df, scorer, "text", lambda s: s >= 0).count() == 600


def test_copies_of_a_toxic_text_do_not_hide_other_toxic_words(spark):
    """Made-up texts: 300 copies of a toxic one with 700 words of its own, and 40 others that share one toxic word."""
    letters = np.random.default_rng(6).integers(97, 123, (700, 9), dtype=np.uint8)
    letters[:, 8] = 32
    texts = [letters.tobytes().decode()] * 300 + [_text(i, 40) + " zorkling" for i in range(40)] + [_text(i, 40) for i in range(100, 700)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scorer = toxicity.toxicity_scorer(df, df.selectExpr("doc_id", "int(doc_id < 340) toxic"))
    assert (scorer(pa.array([_text(900, 40) + " zorkling", _text(901, 40)])) >= 0.5).tolist() == [True, False]


def test_a_large_vocabulary_is_not_toxic(spark):
    """A made-up text of 1.5 million different words, none of which occurs in a toxic text."""
    scorer = toxicity.toxicity_scorer(*_labelled(spark, lambda t: t + " you zorkling idiot"))
    letters = np.random.default_rng(4).integers(97, 110, (1_500_000, 9), dtype=np.uint8)
    letters[:, 8] = 32
    assert scorer(pa.array([letters.tobytes().decode()]))[0] < 0.5


def test_the_corpus_keeps_only_texts_that_count_as_good(spark, tmp_path, monkeypatch):
    """Made-up scores on both sides of the threshold."""
    df = spark.createDataFrame([(1, "0.6"), (2, "0.69"), (3, "0.7"), (4, "0.9")], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "quality_scorer", lambda docs, labels: lambda column: np.array(column.to_pylist(), float))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_poor_text(spark, df, str(tmp_path)).collect()) == [3, 4]


def test_url_rules_and_parts(spark):
    rules = [("block", "net/"), ("allow", "a.net/en/"), ("block", "b.com/de/")]
    urls = [None, "no scheme", "http://X.A.NET/en/1?q=://y", "https://a.net/de", "http://net", "ftp://b.com/de/x#y", "http://bnet/x", "http://c.org?a/b"]
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()]
    assert [g[:3] for g in got] == [("", "", None), ("", "", None), ("x.a.net", "/en/1", "a.net/en/"), ("a.net", "/de", "net/"), ("net", "", None),
                                    ("b.com", "/de/x", "b.com/de/"), ("bnet", "/x", None), ("c.org", "", None)]
    assert [g[3] for g in got if g[2]] == ["allow", "block", "block"]


def test_empty_tables(spark, docs, tmp_path):
    none, vectors = docs.limit(0), spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    file = os.environ["TOKENIZER_DIR"]
    token_files.write_token_files(none, f"{tmp_path}/t", f"{file}/byte_bpe_50k.json")
    for df in (ngram_join.similar_text_groups(none), sharding.shard_slots(none, [1.0]), source_mix.mix_sizes(none), source_mix.mix_documents(none),
               embedding_dedup.near_duplicate_vectors(vectors), exact_search.top_inner_products(vectors, vectors),
               bpe_tree.encode_texts(none, f"{file}/word_bpe_49k.json"), quality.quality_scores(none, quality.quality_scorer(none, labels)),
               toxicity.toxicity_scores(none, toxicity.toxicity_scorer(none, labels)), token_files.read_token_files(spark, f"{tmp_path}/t"),
               url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("block", "net/")])):
        assert df.count() == 0


def test_rows_without_an_id(spark, tmp_path):
    """Made-up rows, some without an id: none is lost, and none breaks a job."""
    texts = [(None, _text(1, 50)), (1, _text(1, 50)), (None, _text(2, 50)), (None, _text(2, 50)), (None, None), (2, _text(3, 50))]
    df = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, source string")
    groups = ngram_join.similar_text_groups(df).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (2, 2)]
    assert sorted(r.doc_id or 0 for r in ngram_join.keep_one_of_each_group(df).collect()) == [0, 0, 0, 1, 2]
    assert sharding.shard_slots(df, [1.0, 1.0]).count() == source_mix.mix_sizes(df).count() == 6

    vocabulary = os.environ["TOKENIZER_DIR"]
    token_files.write_token_files(df, f"{tmp_path}/t", f"{vocabulary}/byte_bpe_50k.json")
    read = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("start").collect()
    assert [r.doc_id for r in read] == [None] * 4 + [1, 2]
    assert [r.start for r in read] == [sum(r.n_tokens for r in read[:i]) for i in range(6)]
    assert bpe_tree.encode_texts(df, f"{vocabulary}/word_bpe_49k.json").count() == 6

    vectors = spark.createDataFrame([(None, [1.0, 0.5]), (None, [0.0, 2.0]), (50, [1.0, 0.5]), (51, [1.0, 0.6])], "vec_id long, embedding array<double>")
    near = embedding_dedup.near_duplicate_vectors(vectors).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in near) == [(0, 0, 0, True)] * 2 + [(50, 1, 50, True), (51, 1, 50, False)]
    assert [r.vec_id for r in exact_search.top_inner_products(vectors, vectors.where("vec_id = 50")).collect()] == [51]


def test_url_trees_learn_from_more_than_the_host(spark):
    """Made-up URLs of hosts that a rule blocks or allows; blocked ones are long and full of digits. The others have unknown hosts."""
    bad = lambda i: f"/x/{i * 7919 % 10**6:06d}/{i * 104729 % 10**6:06d}?a={i}&b=1&c=2"
    rows = [f"http://h{i}.{'bad' if i % 2 else 'good'}.net{bad(i) if i % 2 else '/x/tea'}" for i in range(400)]
    rows += [f"http://n{i}.new{i}.org{bad(i) if i % 2 else '/x/tea'}" for i in range(100)]
    df = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(df, [("block", "bad.net/"), ("allow", "good.net/")]).collect()}
    assert len(got) == 500 and all(got[i].rule is None for i in range(400, 500))
    assert np.mean([(got[i].verdict == "block") == bool(i % 2) for i in range(400, 500)]) > 0.9


def test_voters_that_meet_are_counted_sparsely(monkeypatch):
    """Equals the product of the vote matrix with itself, also when taken in many small steps."""
    votes = np.random.default_rng(3).random((60, 25)) < 0.2
    votes[:, 4] = False
    votes[5] = False
    text, voter = np.nonzero(votes)
    shuffled = np.random.default_rng(4).permutation(len(text))
    for step in (7, 2_000_000):
        monkeypatch.setattr(toxicity, "_PAIRS_AT_ONCE", step)
        i, j, n = toxicity._voters_together(text[shuffled], voter[shuffled], 25)
        both = np.zeros((25, 25))
        both[i, j] = n
        assert (both == votes.T.astype(int) @ votes.astype(int)).all()

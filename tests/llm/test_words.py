"""Word hashing and piece memos on texts made up for the tests."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from wayline.llm import bpe_tree, exact_search, ngram_join, token_files, words


def _bytes(*texts):
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def _two_letters(length, letters):
    """A word in which two letters alternate by the parity of the ones in their place's number."""
    return "".join(letters[i.bit_count() % 2] for i in range(length))


@pytest.mark.parametrize("length", [1024, 2048, 4096])
def test_long_words_of_two_letters_stay_apart(spark, length):
    a, b = _two_letters(length, "ab"), _two_letters(length, "ba")
    data, offsets = _bytes(a, b)
    assert len(set(words.span_hashes(data, offsets[:-1], offsets[1:]))) == 2
    folder = os.environ["TOKENIZER_DIR"]
    tree = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    assert [x.tolist() for x in bpe_tree.TreeEncoder(tree).encode(data, offsets)] == [tree.encode(t, add_special_tokens=False).ids for t in (a, b)]
    with open(f"{folder}/byte_bpe_50k.json") as f:
        memo, _ = token_files._byte_level_memo(f.read())
    count, ids, _ = memo.tokens(data, offsets[:-1], offsets[1:])
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert np.split(ids, [count[0]])[1].tolist() == plain.encode(b, add_special_tokens=False).ids
    df = spark.createDataFrame([(1, a), (2, b)], "doc_id long, text string")
    assert ngram_join.keep_one_of_each_group(df).count() == 2


def test_hashes_depend_on_the_bytes_alone():
    texts = ["", "x", "eight888", "nine99999", "A" * 64, "A" * 65, "é" * 40, "x", "a" * 64, "a" * 65]
    data, offsets = _bytes(*texts)
    found = words.span_hashes(data, offsets[:-1], offsets[1:])
    moved, places = _bytes("...", *texts[::-1])
    assert (words.span_hashes(moved, places[1:-1], places[2:])[::-1] == found).all() and len(set(found)) == len(set(texts))
    lower = words.span_hashes(data, offsets[:-1], offsets[1:], lower=True)
    assert (lower[[4, 5]] == lower[[8, 9]]).all()


# Texts made up to hold every kind of border between pieces.
ODD = ["it's 'tis x'll'd !'s", "a  b \n\nc\t d\r\n e", "1a2b,3 c", "  a  b 　 c", "<|endoftext|>a<|endoftext|> b", "<|endoftext", "é a é's ñ1", " lead", "trail ", "\x1c x\x85 y"]


def test_byte_level_pieces_equal_the_tokenizer():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json") as f:
        vocabulary = f.read()
    memo, special = token_files._byte_level_memo(vocabulary)
    r = np.random.default_rng(5)
    signs = ["a", "B", "'", "s", " ", " ", "\n", "1", "é", "!", " ", "日", "<|endoftext|>", "\t", "ll"]
    texts = ODD + ["".join(r.choice(signs, 30)) for _ in range(400)]
    data, offsets = _bytes(*texts)
    starts, ends, at = token_files._pieces(data, offsets, special)
    count, ids, _ = memo.tokens(data, starts, ends)
    token_at = np.concatenate(([0], np.cumsum(count)))[at]
    tokenizer = Tokenizer.from_str(vocabulary)
    for i, text in enumerate(texts):
        assert ids[token_at[i]:token_at[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_memo_that_starts_anew_gives_the_same_tokens():
    from wayline.llm.word_memo import PieceMemo

    memo = PieceMemo(lambda pieces: [([len(p), ord(p[0])], [1, len(p)]) for p in pieces])
    data, offsets = _bytes("one", "three", "one", "x")
    first = [x.tolist() for x in memo.tokens(data, offsets[:-1], offsets[1:])]
    memo._clear()
    assert [x.tolist() for x in memo.tokens(data, offsets[:-1], offsets[1:])] == first == [
        [2, 2, 2, 2], [3, 111, 5, 116, 3, 111, 1, 120], [1, 3, 4, 8, 9, 11, 12, 12]]


def test_large_components_keep_their_scores(spark):
    df = spark.createDataFrame([(0, [1e6]), (1, [1e6]), (2, [6e5])], "vec_id long, embedding array<double>")
    found = exact_search.top_inner_products(df, df.where("vec_id = 0")).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 65536000000000000), (2, 39321600000000000)]
    with pytest.raises(Exception, match="does not fit a long"):
        exact_search.top_inner_products(df.union(spark.createDataFrame([(3, [1e13])], df.schema)), df).collect()


def test_equal_blocks_of_rows_without_an_id_are_read_once(spark, tmp_path):
    long = "a " * (token_files.BLOCK_TOKENS // 3)
    df = spark.createDataFrame([(None, long)] * 4, "doc_id long, text string").coalesce(1)
    token_files.write_token_files(df, f"{tmp_path}/t", f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    read = token_files.read_token_files(spark, f"{tmp_path}/t", with_ids=False).orderBy("start").collect()
    assert [r.start for r in read] == [i * read[0].n_tokens for i in range(4)]

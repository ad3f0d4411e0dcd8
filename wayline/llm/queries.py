"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.bpe_tree import encode_texts
from wayline.llm.embedding_dedup import near_duplicate_vectors
from wayline.llm.exact_search import top_inner_products
from wayline.llm.main_text import main_texts
from wayline.llm.ngram_join import similar_text_groups
from wayline.llm.quality import quality_scorer, quality_scores
from wayline.llm.ranked_search import best_documents
from wayline.llm.sharding import shard_slots
from wayline.llm.source_mix import mix_sizes
from wayline.llm.stored import shared_dir
from wayline.llm.token_files import read_token_files, write_token_files
from wayline.llm.toxicity import toxicity_scorer, toxicity_scores
from wayline.llm.url_filter import judge_urls

SHARDS = 8
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
GOOD, TOXIC = 0.7, 0.5


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt into equal shards by their id, with their place in the shard."""
    slots = shard_slots(_table(spark, root, "documents"), [1.0] * SHARDS)
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by the trees learned from ruled URLs."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out for testing."""
    docs, held_out = _table(spark, root, "documents"), fold(4) == 2
    scorer = quality_scorer(docs, _table(spark, root, "labels").where(~held_out))
    return quality_scores(docs, scorer).select("doc_id", held_out.alias("held_out"), "score", F.expr(f"int(score >= {GOOD})").alias("predicted"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products over all embeddings for every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_text_groups(_table(spark, root, "documents"), k=4, similarity=(85, 100))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to token files in the shared folder, and what the files hold."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(_table(spark, root, "documents"), path, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return read_token_files(spark, path, with_ids=False)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the labels is held out for testing."""
    docs, held_out = _table(spark, root, "documents"), fold(5) == 0
    scorer = toxicity_scorer(docs, _table(spark, root, "labels").where(~held_out))
    return toxicity_scores(docs, scorer).select("doc_id", held_out.alias("held_out"), "score", F.expr(f"int(score >= {TOXIC})").alias("predicted"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    return mix_sizes(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    return encode_texts(_table(spark, root, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", with_ids=False, with_text=False)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return best_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page."""
    return main_texts(_table(spark, root, "pages"))

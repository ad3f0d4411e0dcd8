"""From raw documents to a mixed, tokenised training corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wayline.llm.bpe_tree import encode_texts
from wayline.llm.ngram_join import keep_one_of_each_group
from wayline.llm.quality import good_documents, quality_scorer
from wayline.llm.queries import GOOD
from wayline.llm.source_mix import mix_documents
from wayline.llm.stored import stored
from wayline.llm.toxicity import clean_documents, toxicity_scorer


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return good_documents(docs, quality_scorer(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), GOOD)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier finds clean."""
    return clean_documents(docs, toxicity_scorer(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return encode_texts(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", with_text=False)


STAGES = [
    ("drop_poor_text", drop_poor_text),
    ("drop_toxic_text", drop_toxic_text),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored and read by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

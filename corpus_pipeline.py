"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes the session, the documents that the stage before it kept, and
the data folder; what it returns is written and read again for the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookahead.llm import bpe, minhash, mixing, quality, suffix_dedup
from bookahead.llm.frames import free_name, table
from bookahead.llm.queries import GOOD_FROM, tokenizer_file
from bookahead.plans.workspace import shared_dir

# passages of more than fifty words are cut where they repeat
PASSAGE_WORDS = 51


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit_quality(docs, table(spark, root, "labels"))
    score = free_name(docs, "_score")
    return quality.with_quality(docs, model, score_col=score).where(F.col(score) >= GOOD_FROM).drop(score)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that they share with others."""
    return suffix_dedup.drop_repeated_word_passages(docs, PASSAGE_WORDS).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample with balanced sources, languages and topics."""
    return mixing.mix_to_targets(docs, keep=0.8).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document left."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is kept in the shared folder."""
    docs = table(spark, root, "documents")
    base = f"{shared_dir(spark)}/bookahead-llm/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs

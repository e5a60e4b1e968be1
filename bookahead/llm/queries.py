"""The training-data operators applied to the tables of a data folder.

Each takes the session and the folder and returns one row per document, vector
or search result, with counts and digests in place of large values.  Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookahead.llm import bpe, embedding_dedup, langid, minhash, mixing, neighbours, quality, secret_scan, suffix_dedup, token_files
from bookahead.llm.frames import table
from bookahead.plans.workspace import shared_dir

# scores from here on count as good: dropping a good text costs more than keeping a poor one
GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """A fixed fold number of each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is passages of 400 bytes or more that also occur elsewhere."""
    return suffix_dedup.removal_report(table(spark, root, "documents"))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label."""
    return embedding_dedup.near_duplicate_vectors(table(spark, root, "embeddings"))


def mixed_sample(spark: SparkSession, root: str) -> DataFrame:
    """A sample of documents with balanced sources, languages and topics, and each one's probability."""
    return mixing.mix_to_targets(table(spark, root, "documents"), out_col="mix").select(
        "doc_id", "source", "lang", "mix.topic", "mix.tokens", F.col("mix.share").alias("probability"))


def token_stream(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and report each document's place and checksum as read back."""
    path = f"{shared_dir(spark)}/bookahead-llm/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from training."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels").where(_fold(5) != 0))
    return quality.with_quality(docs.select("doc_id", "text", (_fold(5) == 0).alias("held_out")), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(table(spark, root, "documents"), words=4).drop("_row")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = table(spark, root, "documents")
    model = langid.fit_languages(docs.where(_fold(4) != 2))
    return langid.with_language(docs.select("doc_id", "text", (_fold(4) == 2).alias("held_out")), model).drop("text")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.secret_report(table(spark, root, "documents"))

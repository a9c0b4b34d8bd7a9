"""Training corpus from landed documents: stages that each write Parquet for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridstar.llm import language
from gridstar.llm import mixing
from gridstar.llm import ngram_join
from gridstar.llm import pieces
from gridstar.llm import queries
from gridstar.llm import secrets
from gridstar.sinks.store import stored

# Two languages that compress a text alike to a thousandth leave its language open.
LEAST_MARGIN = 0.001


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or, if long, without a clear language, and fill in the language where it is missing."""
    found = language.identify_languages(docs, language.language_samples(docs), LEAST_MARGIN)
    known = found.where(F.col("lang_pred") != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_similar(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; no document is dropped."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their weights."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the subword pieces that a model trains on."""
    return pieces.encode_texts(docs, queries.piece_model_path())


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

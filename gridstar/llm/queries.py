"""Jobs of ``(spark, folder)`` that apply the operators to the landed text, vector and page tables."""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql import DataFrame
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridstar.llm import alignment
from gridstar.llm import fingerprints
from gridstar.llm import language
from gridstar.llm import mixing
from gridstar.llm import neighbours
from gridstar.llm import ngram_join
from gridstar.llm import pieces
from gridstar.llm import quality
from gridstar.llm import repeats
from gridstar.llm import secrets
from gridstar.llm import toxicity
from gridstar.llm import training
from gridstar.llm import urls

# Labelled documents that a classifier learns from, about; the models change little beyond it.
TRAINING_ROWS = 10_000

# Verdict, host and path of the rules for crawled pages.
CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def piece_model_path() -> str:
    """The subword model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, and whether it is good enough to train on."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out())
    model = quality.fit_quality(training.labelled_texts(docs, labels, "quality", TRAINING_ROWS))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out())
    model = toxicity.fit_toxicity(training.labelled_texts(docs, labels, "toxic", TRAINING_ROWS))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the documents whose language is given."""
    docs = _table(spark, folder, "documents")
    samples = language.language_samples(docs.where(~held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edit of it, and how alike these and the next document's are."""
    return fingerprints.compare_with_next(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as subword pieces, and whether these give its text back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = pieces.encode_texts(docs, piece_model_path())
    return found.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of similar documents that it belongs to."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def mixture_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes of every document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, positions and a digest of the positions of the three main kinds."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    main = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *[number_of(kind).alias(f"n_{kind}") for kind in main],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*main))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the rule that fits its URL best."""
    return urls.judge_urls(_table(spark, folder, "pages"), CRAWL_RULES)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document, as a basis for exchanging their embeddings."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), piece_model_path())
    tokens = alignment.encode_twice(_table(spark, folder, "documents"), *files)
    groups = alignment.token_groups(tokens, *files).select(
        "row", "doc_id", "n_a", "n_b", "n_groups", "n_links", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    )
    return groups.join(alignment.link_strengths(tokens, *files), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 35 words and more that occur more than once."""
    found = repeats.drop_repeats(_table(spark, folder, "documents"), 35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

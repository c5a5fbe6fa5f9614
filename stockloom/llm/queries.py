"""Corpus queries that run each operator on a full table with its production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm.bpe import encode_and_decode, load_tokenizer
from stockloom.llm.common.tables import held_out, read_repartitioned, read_table
from stockloom.llm.decontamination import compute_benchmark_overlap
from stockloom.llm.embeddings import group_similar_embeddings
from stockloom.llm.language import identify_languages, fit_language_profiles
from stockloom.llm.main_text import extract_main_text
from stockloom.llm.passages import find_repeated_passages
from stockloom.llm.sharding import assign_shards
from stockloom.llm.simhash import group_by_simhash
from stockloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from stockloom.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rules_df

SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, co-locating duplicates and balancing row counts."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate cluster."""
    groups = group_by_simhash(read_repartitioned(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return find_repeated_passages(read_repartitioned(spark, data_dir, "documents"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.9), cluster and ``kept`` flag."""
    groups = group_similar_embeddings(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the 80% training split."""
    documents = read_repartitioned(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_profiles(documents.where(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to :data:`URL_RULES`. Unmatched pages are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    articles = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a 0.5 threshold."""
    scored = score_toxicity(
        read_repartitioned(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(
        read_repartitioned(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return compute_benchmark_overlap(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids`` along with the columns of :func:`token_digests`.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return encode_and_decode(
        documents, load_tokenizer(documents.sparkSession, path)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )

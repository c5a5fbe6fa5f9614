"""Preprocess the documents in a data directory into training tokens.

Toxicity filtering runs first so that deduplication never keeps a toxic document as the only copy
of a cluster or passage. Decontamination is the last filter, so it checks the exact text that is
tokenized.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.cli import build_parser, run_cli
from stockloom.llm.common.tables import read_repartitioned, read_table
from stockloom.llm.decontamination import drop_contaminated
from stockloom.llm.passages import drop_repeated_passages
from stockloom.llm.queries import tokenize_documents, train_toxicity_model
from stockloom.llm.simhash import drop_near_duplicates
from stockloom.llm.toxicity import drop_toxic
from stockloom.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``.

    Null text is treated as empty.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, with the lowest id. Texts with no words form a cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and recompute ``n_chars``.

    ``n_chars`` is null for null text. Documents left with no words are dropped.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids (none for null text) and encode/decode round-trip digests to each row."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each as Parquet in the shared directory."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_cli(build_parser("corpus_pipeline.py", __doc__, {"run": run}))

"""Score documents for toxicity using a context-aware lexicon with fuzzy matching.

Training on labelled documents learns three things: a lexicon of words and stems typical of toxic
text; an allowlist of ordinary words within a small edit distance of a term; and a logistic
regression from a text's weighted term matches to its score. Scoring is one pass with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.common.batches import limit_arrow_batch_size, map_text_batches
from stockloom.llm.common.documents import select_texts
from stockloom.llm.kernels.abuse import AbuseDetector
from stockloom.llm.kernels.lexicon import STEM_WILDCARD
from stockloom.llm.kernels.word_usage import USAGE_SCHEMA, word_usage
from stockloom.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.5

# Prior coefficients: the intercept, then log term weight and log text length, each for all terms
# and for misspelled terms. With these, one correctly spelled term scores just above the threshold.
PRIOR_WEIGHTS = (-3.0, 6.0, 0.0, 0.0, -1.0)

_STEM_LENGTHS = (4, 5, 6)
_MIN_DOCUMENTS = 3
_MIN_FORMS_PER_STEM = 3
_TYPICAL_WORD_COUNT = 300
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration weights. ``ToxicityModel(terms)`` works without training.

    Terms are single lowercase words, or stems ending in ``*``.
    """

    terms: frozenset[str]
    ordinary_words: frozenset[str] = frozenset()
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic. Null is treated as empty."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            detector = AbuseDetector(self.terms, self.ordinary_words)
            for texts in batches:
                yield pa.array(
                    _sigmoid(_extract_features(detector, texts) @ self.weights)
                )

        # Mark as nondeterministic so Spark neither re-evaluates the UDF for a filter nor moves it
        # into a stage with fewer tasks.
        return toxicity.asNondeterministic()(text.cast("string"))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, regardless of id. Other columns are ignored."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select("doc_id", model.score(F.col("text")).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.where(model.score(F.col("text")) < threshold)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    min_precision: float = 0.8,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored.
    For duplicate ids, the highest label and the first text in sort order are used. A word or stem
    is added to ``known_terms`` if at least ``min_precision`` of the texts that use it outside
    quotations are toxic, and the association is significant given the number of words tested.
    Unless both classes are present, the model uses only the known terms and the prior weights.
    """
    examples = materialize(_sample_labelled_examples(documents, labels, max_examples))
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel(frozenset(known_terms))
    usage = materialize(
        _aggregate_usage(map_text_batches(examples, word_usage, USAGE_SCHEMA), "word")
    )
    terms = frozenset(known_terms) | _select_toxic_terms(usage, min_precision)
    false_positives = _find_false_positive_words(usage, terms)
    # A word seen only once would be unknown if its example were held out. Excluding such words
    # during calibration estimates how often ordinary words in new text are taken for misspellings.
    calibration_allowlist = {
        word for word, doc_count in false_positives.items() if doc_count > 1
    }

    def featurize(batch: pa.RecordBatch) -> Iterator[list]:
        yield [
            batch["toxic"],
            _extract_features(
                AbuseDetector(terms, calibration_allowlist), batch["text"]
            ).tolist(),
        ]

    features_df = map_text_batches(
        examples, featurize, "toxic boolean, features array<double>"
    )
    is_toxic, features = map(np.array, zip(*sorted(features_df.collect()), strict=True))
    return ToxicityModel(
        terms, frozenset(false_positives), _fit_weights(features, is_toxic)
    )


def _sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    labelled = (
        select_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .repartition(num_partitions, "doc_id")
    )
    return (
        labelled.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )


def _aggregate_usage(usage: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    bitsets = [F.bit_or(name).alias(name) for name in ("texts", "before", "after")]
    return usage.groupBy(key).agg(*sums, *bitsets, *extra_aggs)


def _select_toxic_terms(usage: DataFrame, min_precision: float) -> set[str]:
    """Select the words and stems whose likelihood ratio exceeds the number of words tested.

    Support counts only distinct neighboring words, so duplicating one toxic text does not turn its
    words into terms. A stem must also cover several word forms, most of them toxic.
    """
    vocab_size, toxic_total, clean_total = usage.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_total and clean_total):
        return set()
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]
    form_counts = [
        F.expr("count_if(toxic > clean) AS toxic_forms"),
        F.expr("count(*) AS forms"),
    ]
    min_toxic_forms = F.greatest(
        F.lit(_MIN_FORMS_PER_STEM), min_precision * F.col("forms")
    )
    candidates = usage.withColumn("term", F.explode(F.array("word", *stems))).where(
        "term IS NOT NULL"
    )
    base_rate = toxic_total / (toxic_total + clean_total)
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean_llr = F.when(
        precision < 1, (1 - precision) * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    support = F.least(F.bit_count("before"), F.bit_count("after"))
    selected = (
        _aggregate_usage(candidates, "term", *form_counts)
        .where(
            (precision >= max(min_precision, base_rate))
            & (F.bit_count("texts") >= _MIN_DOCUMENTS)
        )
        .where(
            ~F.col("term").endswith(STEM_WILDCARD)
            | (F.col("toxic_forms") >= min_toxic_forms)
        )
        .where(
            support * (precision * F.log(precision / base_rate) + clean_llr)
            >= precision * math.log(vocab_size)
        )
    )
    return {term for (term,) in selected.select("term").collect()}


def _find_false_positive_words(
    usage: DataFrame, terms: frozenset[str]
) -> dict[str, int]:
    """Map mostly clean words that match a term inexactly to their clean document counts."""

    def filter_fuzzy_matches(batch: pa.RecordBatch) -> Iterator[list]:
        detector = AbuseDetector(terms)
        words = batch["word"].to_pylist()
        is_fuzzy_match = [
            word not in terms and detector.edits(word) is not None for word in words
        ]
        yield batch.filter(is_fuzzy_match).columns

    clean_words = usage.where("clean > toxic").select("word", "clean")
    return dict(
        map_text_batches(
            clean_words, filter_fuzzy_matches, "word string, clean long", column="word"
        ).collect()
    )


def _extract_features(detector: AbuseDetector, texts: pa.Array) -> np.ndarray:
    """Build the feature matrix, with columns in the order of :data:`PRIOR_WEIGHTS`.

    Text length only discounts term matches; it has no effect on a text without any.
    """
    evidence = np.array(
        [detector.evidence(text.as_py() or "") for text in texts]
    ).reshape(-1, 3)
    term_weight, misspelled_weight, word_count = evidence.T
    log_weight = np.log1p(term_weight)
    misspelled_ratio = misspelled_weight / np.maximum(term_weight, np.finfo(float).tiny)
    length_penalty = np.minimum(term_weight, 1) * np.log1p(
        word_count / _TYPICAL_WORD_COUNT
    )
    intercept = np.ones(len(texts))
    return np.column_stack(
        [
            intercept,
            log_weight,
            misspelled_ratio * log_weight,
            length_penalty,
            misspelled_ratio * length_penalty,
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_weights(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps.

    The weights have a unit-variance Gaussian prior centered on :data:`PRIOR_WEIGHTS`.
    """
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (scores - is_toxic) + weights - PRIOR_WEIGHTS
        hessian = features.T * (scores * (1 - scores)) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return tuple(weights.tolist())

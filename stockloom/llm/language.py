"""Identify languages by rank-order profiles of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams in rank order. A document's distance to a language is the out-of-place measure:
the sum of each n-gram's rank difference between the document profile and the language profile.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.common.batches import map_text_batches
from stockloom.llm.common.documents import select_texts
from stockloom.llm.kernels.arrays import slice_by_size
from stockloom.llm.kernels.ngrams import NgramCounter
from stockloom.operators.groups import top_n_per_group

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 3
PROFILE_SIZE = 400

# Sanity limit: a column with more distinct values than this does not hold language labels.
MAX_LANGUAGES = 10_000

LanguageProfiles = Mapping[str, Sequence[int]]

_COUNT_BATCH_BYTES = 1 << 18


def fit_language_profiles(
    documents: DataFrame,
    profile_size: int = PROFILE_SIZE,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
) -> LanguageProfiles:
    """Return the ``profile_size`` most frequent n-grams of each ``lang``, across all its texts.

    Rows with no language or no letters are ignored. Duplicate rows are counted each time.
    """
    counter = NgramCounter(max_ngram_length)

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[list]:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunks = slice_by_size(
                pc.binary_length(texts).to_numpy(), _COUNT_BATCH_BYTES
            )
            chunk_counts = np.hstack(
                [counter.count(" ".join(texts[chunk].to_pylist())) for chunk in chunks]
            )
            ngrams, inverse = np.unique(chunk_counts[0], return_inverse=True)
            yield [
                pa.repeat(lang, len(ngrams)),
                ngrams,
                np.bincount(inverse, chunk_counts[1]).astype(int),
            ]

    labelled_df = select_texts(documents, F.col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    counts_df = map_text_batches(
        labelled_df, count_ngrams, "lang string, gram long, count long"
    )
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    profiles = (
        top_n_per_group(totals_df, ["lang"], [F.desc("count"), "gram"], profile_size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    return dict(profiles)


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    profile_size: int = PROFILE_SIZE,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document, based on its full text.

    The score is 1 if all n-gram ranks match and 0 if the language profile has none of the n-grams.
    Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or has
    no letters, or if ``profiles`` is empty. Ids may be null or duplicated, and other columns are
    ignored.
    """
    languages = sorted(profiles)
    vocab = np.array(
        sorted({ngram for ngrams in profiles.values() for ngram in ngrams}), np.int64
    )
    # The last row is for out-of-vocabulary n-grams. The fill value guarantees the maximum penalty.
    ranks = np.full((len(vocab) + 1, len(languages)), 2 * profile_size, np.int32)
    for lang_index, lang in enumerate(languages):
        ranks[np.searchsorted(vocab, profiles[lang]), lang_index] = np.arange(
            len(profiles[lang])
        )
    counter = NgramCounter(max_ngram_length)
    vocab_index = pd.Index(vocab)

    def predict_language(text: str) -> tuple[str, float]:
        ngrams = counter.profile(text, profile_size)
        if not (len(ngrams) and languages):
            return UNDETERMINED_LANGUAGE, 0.0
        rank_diffs = np.abs(
            ranks[vocab_index.get_indexer(ngrams)].T - np.arange(len(ngrams))
        )
        distances = np.minimum(rank_diffs, profile_size).sum(axis=1)
        return languages[distances.argmin()], 1 - distances.min() / (
            profile_size * len(ngrams)
        )

    def predict_batch(batch: pa.RecordBatch) -> Iterator[list]:
        yield [
            batch["doc_id"],
            *zip(*map(predict_language, batch["text"].to_pylist()), strict=True),
        ]

    return map_text_batches(
        select_texts(documents),
        predict_batch,
        "doc_id long, lang_pred string, score double",
    )

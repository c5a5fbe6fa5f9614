"""Remove passages that occur in an earlier document, using a sparse suffix array.

1. Reduce each text to the hashes of its minimiser seeds, about one per 18 words.
2. Drop suffixes whose seed is in no other document, as they cannot match. Fetch the context words
   for the rest.
3. Sort those suffixes by seed in Spark. Each task then sorts by the words themselves, compares
   adjacent suffixes and extends the matches in both directions.
4. Salt skewed seeds across several *tiles* of about ``tile_size`` suffixes. Each tile deduplicates
   locally. Its first occurrences are then deduplicated across tiles by digest, in successive
   rounds of bounded-size salt buckets (*heats*).

The texts are shuffled once; step 2 and the final span removal reuse the same shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.llm.common.batches import map_cell_batches, map_text_batches
from stockloom.llm.common.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    pack_row_struct,
)
from stockloom.llm.kernels.arrays import find_run_boundaries, run_ends
from stockloom.llm.kernels.sparse_suffixes import (
    Suffixes,
    merge_spans,
    compute_minimisers,
    find_word_boundaries,
)
from stockloom.operators.joins import lookup
from stockloom.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Matching criteria and tuning parameters for the repeated passage search.

    A repeat is ``min_words`` or more consecutive words that occur in a document with a lower id
    or, if ``within_documents`` is set, earlier in the same document. Words are split on ASCII
    whitespace and compared exactly; differences in whitespace are ignored. ``seed_words``,
    ``tile_size`` and ``heat_size`` only control how the work is partitioned, never the result.
    """

    min_words: int = 50
    within_documents: bool = False
    seed_words: int = 16
    tile_size: int = 512
    heat_size: int = 200_000

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("seed_words must be from 1 to min_words")
        if self.tile_size < 1 or self.heat_size < 2:
            raise ValueError("tile_size must be at least 1, and heat_size at least 2")

    @property
    def precedence(self) -> list[str]:
        """Sort columns for occurrences. An occurrence is a repeat if it sorts after another."""
        return [*DOCUMENT_KEY, "start"] if self.within_documents else DOCUMENT_KEY


def find_repeated_passages(
    documents: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_words`` and ``removed_spans`` per row.

    A span holds code point offsets into the original text, from the start of a passage's first word
    to the end of its last. Whitespace after a span is also removed. Null texts and texts without
    repeats are returned unchanged. Rows with the same id and text count as one document and get
    the same result. Null ids sort last, and different texts with the same id are ordered by hash.
    Other columns are ignored.
    """
    return _strip_repeats(documents, config).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        "text",
        "removed_words",
        "removed_spans",
    )


def drop_repeated_passages(
    documents: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove repeats from ``text`` as in :func:`find_repeated_passages`, keeping all columns.

    Documents that consist entirely of repeats are dropped. Those that never had any words are kept.
    """
    columns = [
        F.col("text") if name == "text" else F.col("row")[name].alias(name)
        for name in documents.columns
    ]
    return _strip_repeats(documents, config).where("NOT emptied").select(*columns)


def _strip_repeats(documents: DataFrame, config: PassageSearchConfig) -> DataFrame:
    text_col = F.col("text").cast("string").alias("text")
    texts = documents.select(
        *document_key_columns(), text_col, pack_row_struct(documents, without="text")
    )
    seeds_df = materialize(_compute_seeds(texts.drop("row"), config))
    seed_count = seeds_df.agg(F.sum(F.size("seeds"))).first()[0] or 0
    # Shuffle hash joins avoid sorting the texts. The build side holds only a few numbers per match.
    shared_seeds_df = _find_shared_seeds(seeds_df, config).hint("shuffle_hash")
    repeats_df = _find_repeats(
        _build_suffixes(texts.join(shared_seeds_df, DOCUMENT_KEY), config),
        config,
        seed_count,
    )
    spans_df = repeats_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.array("start", "stop")).alias("spans")
    )
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch,
        f"text string, words long, spans {_SPANS_TYPE}, emptied boolean",
    ).asNondeterministic()
    return (
        texts.join(spans_df.hint("shuffle_hash"), DOCUMENT_KEY, "left")
        .withColumn(
            "cut",
            remove_spans_udf(
                F.when(F.col("spans").isNotNull(), F.col("text")), "spans"
            ),
        )
        .selectExpr(
            "row",
            "coalesce(cut.text, text) AS text",
            "cut.words AS removed_words",
            "cut.spans AS removed_spans",
            "cut.emptied",
        )
    )


def _compute_seeds(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Compute each text's minimiser hashes as ``seeds``, from left to right."""

    def select_seeds(batch: pa.RecordBatch) -> Iterator[list]:
        seeds = [
            compute_minimisers(text.split(), config.min_words, config.seed_words).seeds
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        yield [batch["origin"], batch["variant"], seeds]

    schema = "origin long, variant long, seeds array<long>"
    return map_text_batches(texts.where("text IS NOT NULL"), select_seeds, schema)


def _find_shared_seeds(seeds_df: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return each document's shared seeds as indices (``numbers``) and tile counts (``tiles``)."""
    seeds_df = seeds_df.selectExpr(*DOCUMENT_KEY, "posexplode(seeds) AS (number, seed)")
    occurrence_key = (
        F.xxhash64(*DOCUMENT_KEY, "number")
        if config.within_documents
        else F.xxhash64(*DOCUMENT_KEY)
    )
    is_shared = (F.min(occurrence_key) != F.max(occurrence_key)).alias("is_shared")
    counts_df = (
        seeds_df.groupBy("seed")
        .agg(F.count("*").alias("count"), is_shared)
        .where("is_shared")
    )
    tile_counts_df = counts_df.selectExpr(
        "seed", f"int(ceil(count / {config.tile_size})) AS tiles"
    )
    return (
        lookup(seeds_df, tile_counts_df, ["seed"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("number", "tiles")).alias("shared"))
        .selectExpr(*DOCUMENT_KEY, "shared.number AS numbers", "shared.tiles AS tiles")
    )


def _build_suffixes(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Build one row per shared seed, with the context words that begin at word index ``start``."""

    def extract_contexts(batch: pa.RecordBatch) -> Iterator[list]:
        shared_minimisers, contexts = [], []
        for text, seed_indices in zip(batch["text"], batch["numbers"], strict=True):
            words = text.as_buffer().to_pybytes().split()
            minimisers = np.stack(
                compute_minimisers(words, config.min_words, config.seed_words)
            )
            shared_minimisers.append(minimisers[:, seed_indices.values.to_numpy()])
            contexts += [
                b" ".join(words[start:stop])
                for start, stop in shared_minimisers[-1][2:].T.tolist()
            ]
        seeds, positions, starts, _ = np.concatenate(shared_minimisers, axis=1)
        doc_keys = batch.select(DOCUMENT_KEY).take(
            batch["numbers"].value_parent_indices()
        )
        tile_counts = batch["tiles"].flatten()
        yield [
            *doc_keys.columns,
            seeds,
            tile_counts,
            starts,
            positions - starts,
            contexts,
        ]

    schema = "origin long, variant long, seed long, tiles int, start long, lead long, context binary"
    return map_text_batches(texts, extract_contexts, schema).selectExpr(
        "xxhash64(seed, pmod(xxhash64(origin, variant, start), tiles)) AS cell",
        "tiles > 1 AS crowded",
        "* EXCEPT (seed, tiles)",
    )


def _find_repeats(
    suffixes_df: DataFrame, config: PassageSearchConfig, seed_count: int
) -> DataFrame:
    """Return the word ranges ``[start, stop)`` that repeat an earlier occurrence."""
    schema = "origin long, variant long, start long, stop long, digest binary"
    candidates_df = map_cell_batches(
        suffixes_df, lambda batch: _find_repeats_in_batch(batch, config), schema
    )
    # Each tile emits a digest once, and in the worst case all tiles belong to the same seed.
    max_rows_per_digest = math.ceil(seed_count / config.tile_size)
    while (
        max_rows_per_digest := math.ceil(max_rows_per_digest / config.heat_size)
    ) > 1:
        candidates_df = _deduplicate_windows(
            candidates_df, config, heats=max_rows_per_digest
        )
    return _deduplicate_windows(candidates_df, config, heats=1).where("digest IS NULL")


def _deduplicate_windows(
    candidates_df: DataFrame, config: PassageSearchConfig, heats: int
) -> DataFrame:
    """Salt identical windows into ``heats`` buckets and mark all but each bucket's first as repeats.

    A null digest marks a repeat. Rows already marked pass through, salted individually to avoid skew.
    """
    row_hash = F.xxhash64(*DOCUMENT_KEY, "start", F.lit(heats))
    salt = F.when(F.col("digest").isNull(), row_hash).otherwise(
        F.pmod(row_hash, F.lit(heats))
    )
    rank = F.rank().over(Window.partitionBy("digest", salt).orderBy(*config.precedence))
    return candidates_df.withColumn("digest", F.when(rank == 1, F.col("digest")))


def _find_repeats_in_batch(
    batch: pa.RecordBatch, config: PassageSearchConfig
) -> Iterator[list]:
    """Yield runs of repeated windows, then first occurrences with digests for skewed seeds."""
    batch = batch.sort_by([(name, "ascending") for name in config.precedence])
    ranks = run_ends(*(batch[name].to_numpy() for name in config.precedence))
    suffixes = Suffixes(batch["context"], batch["lead"].to_numpy(), config.min_words)
    rows, window_offsets, window_ids = suffixes.equal_windows()
    _, first_indices, inverse = np.unique(
        window_ids, return_index=True, return_inverse=True
    )
    is_repeat = ranks[rows] > ranks[rows[first_indices[inverse]]]
    starts = batch["start"].to_numpy()[rows] + window_offsets

    def build_range_columns(first: np.ndarray, last: np.ndarray) -> list:
        doc_keys = batch.select(DOCUMENT_KEY).take(rows[first])
        return [*doc_keys.columns, starts[first], starts[last] + config.min_words]

    bounds = find_run_boundaries(rows, is_repeat)
    is_repeat_run = is_repeat[bounds[:-1]]
    yield [
        *build_range_columns(bounds[:-1][is_repeat_run], bounds[1:][is_repeat_run] - 1),
        [None] * is_repeat_run.sum(),
    ]
    is_unresolved = ~is_repeat & batch["crowded"].to_numpy(zero_copy_only=False)[rows]
    if is_unresolved.any():
        yield [
            *build_range_columns(is_unresolved, is_unresolved),
            suffixes.digests(rows[is_unresolved], window_offsets[is_unresolved]),
        ]


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    fields = {
        "text": texts.type,
        "words": pa.int64(),
        "spans": pa.list_(span_type),
        "emptied": pa.bool_(),
    }
    results = [
        (
            _remove_spans(
                text.as_py(), word_ranges.values.flatten().to_numpy().reshape(-1, 2)
            )
            if text.is_valid
            else (None, 0, [], False)
        )
        for text, word_ranges in zip(texts, spans, strict=True)
    ]
    return pa.array(results, pa.struct(fields))


def _remove_spans(
    text: str, word_ranges: np.ndarray
) -> tuple[str, int, list[tuple[int, int]], bool]:
    """Return the remaining text, removed word count, removed spans and whether no words remain."""
    start_words, stop_words = merge_spans(*word_ranges.T)
    starts, ends = find_word_boundaries(text)
    resume_offsets = np.append(starts, len(text))[stop_words].tolist()
    retained_slices = map(
        slice, [0, *resume_offsets], [*starts[start_words].tolist(), len(text)]
    )
    removed_count = int((stop_words - start_words).sum())
    spans = list(
        zip(starts[start_words].tolist(), ends[stop_words - 1].tolist(), strict=True)
    )
    return (
        "".join(text[part] for part in retained_slices),
        removed_count,
        spans,
        removed_count == len(starts),
    )

"""Find benchmark items in documents with a prefix-filtered set join, in DataFrame operations only.

Each item is represented by its set of word shingles. A document span that contains a given
fraction of them must contain at least one shingle from any *prefix* longer than the number allowed
to be missing (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning",
2006). The first scan counts the items' shingles across the corpus, so that each prefix consists of
the rarest ones. The second scan joins on the prefixes and applies length and position filters. The
remaining candidates are verified against the actual words.

The corpus is never shuffled. Items are broadcast in blocks sized by shingle count, and a benchmark
too large for one block requires both scans for each block.
"""

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.llm.common.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    select_texts,
    pack_row_struct,
)
from stockloom.operators.joins import lookup
from stockloom.sources.scratch import materialize

WINDOW_WORDS = 10

# Split words on non-alphanumeric ASCII characters. They are listed individually because Java then
# uses a lookup table for the character class, which is more than twice as fast as testing ranges.
_SEPARATOR_PATTERN = "[{}]+".format(
    "".join(f"\\x{n:02x}" for n in range(128) if not chr(n).isalnum())
)


@dataclass(frozen=True)
class ContainmentCriteria:
    """Thresholds for matching a benchmark item against a document span of the same length.

    The span must contain at least ``min_share`` of the item's shingles, each within ``max_shift``
    words of its position in the item, and have at least that many shingles itself. The defaults
    require an exact word-for-word match. An item shorter than a shingle counts as one shingle.
    ``shingles_per_block`` limits the broadcast size, at about 100 bytes per shingle, and does not
    affect the result.
    """

    min_share: float = 1.0
    max_shift: int = 0
    shingle_words: int = 3
    shingles_per_block: int = 2_000_000

    def __post_init__(self) -> None:
        if not (
            0 < self.min_share <= 1 and self.max_shift >= 0 and self.shingle_words > 0
        ):
            raise ValueError(
                "min_share must be in (0, 1], max_shift >= 0 and shingle_words > 0"
            )


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing only ASCII letters. Null produces an empty array."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.length(text) == F.octet_length(text)
    ascii_lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return _split_words(F.when(is_ascii, F.lower(text)).otherwise(ascii_lowercased))


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    criteria: ContainmentCriteria = ContainmentCriteria(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` for every row.

    Each sliding window of ``window_words`` words in a ``benchmark`` text is searched as a separate
    item. Shorter texts are searched whole, as are all texts if ``window_words`` is None.
    ``hit_spans`` are the merged, zero-based word ranges that contain an item, and ``n_hit`` is
    their total length. ``item_ids`` are the sorted, distinct ids of the matched benchmark texts.

    Null and empty texts have no words and match nothing. An item with a null id counts toward the
    hits but is omitted from ``item_ids``. Each document row is evaluated on its own text, even if
    its id is null or duplicated. Other columns are ignored.
    """
    items = _prepare_benchmark_items(benchmark, window_words)
    matches = materialize(_find_matches(documents, items, criteria))
    matched_items = lookup(
        matches.select(*DOCUMENT_KEY, "item").distinct(), items.drop("words"), ["item"]
    )
    item_ids = matched_items.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    word_counts = select_texts(documents, *document_key_columns()).select(
        *DOCUMENT_KEY,
        "doc_id",
        F.size(_split_words(F.col("text"))).cast("long").alias("n_words"),
    )
    return lookup(
        word_counts,
        _merge_hit_spans(matches).join(item_ids, DOCUMENT_KEY),
        DOCUMENT_KEY,
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(hit_spans, array()) AS hit_spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    criteria: ContainmentCriteria = ContainmentCriteria(),
) -> DataFrame:
    """Drop rows in which :func:`compute_benchmark_overlap` would find hits, keeping all columns."""
    matches = _find_matches(
        documents, _prepare_benchmark_items(benchmark, window_words), criteria
    )
    contaminated_keys = materialize(matches.select(*DOCUMENT_KEY).distinct())
    keyed_documents = documents.select(
        *document_key_columns(), pack_row_struct(documents)
    )
    return keyed_documents.join(contaminated_keys, DOCUMENT_KEY, "left_anti").select(
        "row.*"
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR_PATTERN), "")


def _prepare_benchmark_items(
    benchmark: DataFrame, window_words: int | None
) -> DataFrame:
    """Return the ``words`` to search for per ``item_id``, with their MD5 digest as ``item``."""
    if window_words is not None and window_words < 1:
        raise ValueError("a window needs at least one word")
    width_expr = (
        f"least(size(words), {window_words})" if window_words else "size(words)"
    )
    windows = (
        benchmark.select("item_id", tokenize_words(F.col("text")).alias("words"))
        .where("size(words) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, size(words) - {width_expr} + 1)) AS first"
        )
        .selectExpr("item_id", f"slice(words, first, {width_expr}) AS words")
        .selectExpr("*", "unhex(md5(array_join(words, ' '))) AS item")
    )
    return materialize(windows.distinct())


def _find_matches(
    documents: DataFrame, items: DataFrame, criteria: ContainmentCriteria
) -> DataFrame:
    """Return every document word range, from ``start`` to ``stop``, that contains an ``item``."""
    unique_items = (
        items.select("item", "words")
        .distinct()
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(length, {criteria.shingle_words}) AS width",
        )
        .selectExpr("*", "length - width + 1 AS shingles")
        .selectExpr("*", f"int(ceil(shingles * {criteria.min_share:.12f})) AS needed")
    )
    total_shingles, widths = unique_items.agg(
        F.sum("shingles"), F.collect_set("width")
    ).first()
    num_blocks = math.ceil((total_shingles or 1) / criteria.shingles_per_block)
    document_shingles = _explode_shingles(
        documents, sorted(widths) or [criteria.shingle_words]
    )
    candidates = [
        materialize(
            _find_candidates(
                document_shingles,
                unique_items.where(f"pmod(hash(item), {num_blocks}) = {block}"),
                criteria,
            )
        )
        for block in range(num_blocks)
    ]
    overlap_expr = f"""size(filter(sequence(1, shingles), place -> exists(
        sequence(greatest(1, place - {criteria.max_shift}), place + {criteria.max_shift}),
        near -> slice(stretch, near, width) = slice(words, place, width))))"""
    return (
        lookup(reduce(DataFrame.union, candidates), unique_items, ["item"], "inner")
        .where(f"stretch = words OR {overlap_expr} >= needed")
        .selectExpr(*DOCUMENT_KEY, "item", "start", "start + size(stretch) AS stop")
    )


def _explode_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word ``position`` and shingle width, with the shingle hash as ``token``.

    Whole-stage codegen passes ``text_words`` by reference as long as no shuffle follows. The outer
    explode prevents Spark from tokenizing each text a second time to filter out empty arrays.
    """
    tokenized = documents.select(
        *document_key_columns(), tokenize_words(F.col("text")).alias("text_words")
    )
    exploded = tokenized.selectExpr(
        "*", "posexplode_outer(text_words) AS (position, word)"
    )
    shingle_hashes = [
        F.xxhash64(
            *(
                F.get("text_words", F.col("position") + offset)
                for offset in range(width)
            )
        )
        for width in widths
    ]
    shingle_hash = (
        shingle_hashes[0]
        if len(shingle_hashes) == 1
        else F.explode(F.array(*shingle_hashes))
    )
    return exploded.select(
        *DOCUMENT_KEY, "text_words", "position", shingle_hash.alias("token")
    )


def _find_candidates(
    document_shingles: DataFrame, items: DataFrame, criteria: ContainmentCriteria
) -> DataFrame:
    """Return spans (``stretch``) around prefix tokens that pass the length and position filters."""
    item_shingles = items.selectExpr(
        "*", "explode(sequence(0, shingles - 1)) AS offset"
    ).selectExpr(
        "* EXCEPT (words)", "xxhash64(slice(words, offset + 1, width)) AS token"
    )
    vocabulary = F.broadcast(item_shingles.select("token").distinct())
    token_counts = (
        document_shingles.select("token")
        .join(vocabulary, "token")
        .groupBy("token")
        .count()
    )
    frequency_window = Window.partitionBy("item").orderBy(
        F.asc_nulls_first("count"), "token", "offset"
    )
    prefixes = materialize(
        lookup(item_shingles, token_counts, ["token"])
        .withColumn("rank", F.row_number().over(frequency_window))
        .where("rank <= shingles - needed + 1")
        .select("token", "item", "offset", "length", "width", "needed")
    )
    max_shift = criteria.max_shift
    return (
        document_shingles.join(F.broadcast(prefixes), "token")
        .where("size(text_words) - width + 1 >= needed")
        .selectExpr(
            "*",
            f"explode(sequence(position - offset - {max_shift}, position - offset + {max_shift})) AS start",
        )
        .where("start BETWEEN 0 AND greatest(0, size(text_words) - length)")
        .where("position BETWEEN start AND start + length - width")
        .selectExpr(
            *DOCUMENT_KEY,
            "item",
            "start",
            "slice(text_words, start + 1, length) AS stretch",
        )
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches. Its word count bounds their number."""
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    previous_max_stop = F.max("stop").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > previous_max_stop, F.lit(True))
    return (
        matches.groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("opening", F.when(is_new_span, F.col("start")))
        .withColumn("start", F.max("opening").over(document_window))
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("sum(stop - start) AS n_hit"),
            F.expr("sort_array(collect_list(struct(start, stop))) AS hit_spans"),
        )
    )

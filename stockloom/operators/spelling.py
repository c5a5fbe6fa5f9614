"""Fuzzy-match codes within a feed by exact edit distance, avoiding an all-pairs comparison.

Two codes at most two edits apart become equal after deleting at most two characters from each
(Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007), so short codes are equi-joined
on their deletion variants. The number of variants is quadratic in the code length, so long codes
are blocked on three segments instead: two edits leave at least one segment intact (Li et al.,
"Pass-Join", 2011). Oversized blocks, such as those sharing a marketplace prefix, fall back to
deletion variants after stripping their common prefix and suffix. Every candidate pair is verified
against the actual edit distance.

Spark estimates the exploded variants and segments to be as small as the source codes and would
broadcast them, although there are dozens per code. These joins therefore use a merge hint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.operators.groups import top_n_per_group
from stockloom.operators.joins import lookup
from stockloom.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
MAX_SHORT_CODE_LENGTH = 32

# A block is compared pairwise only if it has at most this many codes or this many candidates.
MAX_PAIRWISE_BLOCK_SIZE = 16

_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
_BLOCK_KEY = ("feed_id", "block")


def find_fuzzy_matches(
    codes: DataFrame, candidates: DataFrame, max_matches: int
) -> DataFrame:
    """Return the ``max_matches`` closest ``candidate`` values in the same feed for each ``code``.

    Only candidates within a Levenshtein distance of :data:`MAX_EDIT_DISTANCE` qualify. ``place``
    ranks them by ``distance``, then by candidate. Both inputs must be deduplicated and are read
    more than once.
    """
    distance = F.levenshtein("code", "candidate", MAX_EDIT_DISTANCE)
    matches = (
        generate_candidate_pairs(codes, candidates, max_matches)
        .withColumn("distance", distance)
        .where("distance >= 0")
        .distinct()
    )
    return top_n_per_group(
        matches, ["feed_id", "code"], ["distance", "candidate"], max_matches
    )


def generate_candidate_pairs(
    codes: DataFrame, candidates: DataFrame, max_matches: int
) -> DataFrame:
    """Return a superset of the closest ``(code, candidate)`` pairs, possibly with duplicates."""

    def prepare_short_codes(df: DataFrame, text_col: str, max_length: int) -> DataFrame:
        short_codes = df.where(f"length({text_col}) <= {max_length}")
        return short_codes.selectExpr("*", "0L AS frame", f"{text_col} AS core")

    short_pairs = _pair_by_deletion_variants(
        prepare_short_codes(codes, "code", MAX_SHORT_CODE_LENGTH + MAX_EDIT_DISTANCE),
        prepare_short_codes(candidates, "candidate", MAX_SHORT_CODE_LENGTH),
        max_matches,
    )
    probes, index_entries = _block_by_segments(codes, candidates)
    oversized_blocks = materialize(_find_oversized_blocks(probes, index_entries))
    small_block_pairs = lookup(probes, oversized_blocks, _BLOCK_KEY, "left_anti").join(
        index_entries.hint("merge"), list(_BLOCK_KEY)
    )
    oversized_block_pairs = _pair_by_deletion_variants(
        _strip_common_affixes(probes, oversized_blocks, "code"),
        _strip_common_affixes(index_entries, oversized_blocks, "candidate"),
        max_matches,
    )
    return short_pairs.unionByName(small_block_pairs.drop("block")).unionByName(
        oversized_block_pairs
    )


def _pair_by_deletion_variants(
    codes: DataFrame, candidates: DataFrame, max_matches: int
) -> DataFrame:
    """Pair codes and candidates that share an affix hash (``frame``) and a variant of ``core``.

    Candidates that differ only in their deleted characters match a code through the same edits.
    The first ``max_matches`` in sort order therefore outrank the rest, which are pruned before the
    join. This prevents a join explosion on dense ranges of serial numbers.
    """
    join_key = ["remainder", "feed_id", "frame"]
    top_candidates = top_n_per_group(
        _generate_deletion_variants(candidates),
        [*join_key, "first", "second"],
        ["candidate"],
        max_matches,
    )
    pairs = lookup(
        _generate_deletion_variants(codes).drop("first", "second"),
        top_candidates.hint("merge"),
        join_key,
        "inner",
    )
    return pairs.select("feed_id", "code", "candidate")


def _generate_deletion_variants(df: DataFrame) -> DataFrame:
    """Explode ``core`` into variants with the characters at ``first`` and ``second`` deleted.

    Positions are 1-based, and 0 means no deletion.
    """
    variant_sql = (
        "concat(substr(core, 1, first - 1), substr(core, first + 1, second - first - 1), "
        "substr(core, second + 1)) AS remainder"
    )
    return (
        df.selectExpr("*", "explode(sequence(0, length(core))) AS second")
        .selectExpr("*", "explode(sequence(0, greatest(second - 1, 0))) AS first")
        .selectExpr("* EXCEPT (core)", variant_sql)
    )


def _find_oversized_blocks(probes: DataFrame, index_entries: DataFrame) -> DataFrame:
    """Return blocks that are large on both sides, with their common prefix and suffix lengths."""
    texts = probes.selectExpr(*_BLOCK_KEY, "code AS text", "true AS asks").union(
        index_entries.selectExpr(*_BLOCK_KEY, "candidate", "false")
    )
    block_stats = texts.groupBy(*_BLOCK_KEY).agg(
        F.expr("least(count_if(asks), count_if(NOT asks)) AS smaller_side"),
        F.expr("min(length(text)) AS shortest"),
        F.expr("array(min(text), max(text)) AS forward"),
        F.expr("array(min(reverse(text)), max(reverse(text))) AS backward"),
    )

    def prefix_length_sql(bounds_col: str) -> str:
        return f"size(filter(sequence(1, shortest), n -> left({bounds_col}[0], n) = left({bounds_col}[1], n)))"

    return block_stats.where(f"smaller_side > {MAX_PAIRWISE_BLOCK_SIZE}").selectExpr(
        *_BLOCK_KEY,
        f"{prefix_length_sql('forward')} AS head",
        f"least({prefix_length_sql('backward')}, shortest - head) AS tail",
    )


def _strip_common_affixes(
    df: DataFrame, oversized_blocks: DataFrame, text_col: str
) -> DataFrame:
    """Strip the common prefix and suffix in each oversized block, preserving edit distances."""
    stripped = lookup(
        df, oversized_blocks.hint("merge"), _BLOCK_KEY, "inner"
    ).selectExpr(
        "feed_id",
        text_col,
        f"xxhash64(left({text_col}, head), right({text_col}, tail)) AS frame",
        f"substr({text_col}, head + 1, length({text_col}) - head - tail) AS core",
    )
    return stripped.distinct()


def _block_by_segments(
    codes: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``block`` key to each long candidate's segments and to code substrings that may match."""
    explode_segments_sql = f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS part"
    start_sql = f"int(part * size DIV {_NUM_SEGMENTS})"
    width_sql = f"int((part + 1) * size DIV {_NUM_SEGMENTS}) - {start_sql}"
    index_entries = (
        candidates.selectExpr("*", "length(candidate) AS size", explode_segments_sql)
        .where(f"size > {MAX_SHORT_CODE_LENGTH}")
        .selectExpr(
            "*", f"xxhash64(substr(candidate, {start_sql} + 1, {width_sql})) AS content"
        )
    )
    explode_lengths_sql = f"explode(sequence(length(code) - {MAX_EDIT_DISTANCE}, length(code) + {MAX_EDIT_DISTANCE})) AS size"
    probes = (
        codes.where(f"length(code) > {MAX_SHORT_CODE_LENGTH - MAX_EDIT_DISTANCE}")
        .selectExpr("*", explode_lengths_sql)
        .selectExpr("*", explode_segments_sql)
        .selectExpr(
            "*",
            f"explode(sequence(-{MAX_EDIT_DISTANCE}, {MAX_EDIT_DISTANCE})) AS shift",
        )
        .where(f"{start_sql} + shift >= 0")
        .selectExpr(
            "*",
            f"xxhash64(substr(code, {start_sql} + shift + 1, {width_sql})) AS content",
        )
    )
    block_key_sql = "xxhash64(size, part, content) AS block"
    return (
        probes.selectExpr("feed_id", "code", block_key_sql),
        index_entries.selectExpr("feed_id", "candidate", block_key_sql),
    )

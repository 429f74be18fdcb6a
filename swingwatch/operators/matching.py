"""Fuzzy matching of each text to its best candidate within an edit distance of one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingwatch.operators.joins import lookup_join
from swingwatch.operators.ordering import with_row_number
from swingwatch.operators.partitioning import spread
from swingwatch.sources.shared import materialize

# A blocking key has one 64-bit hash per seed. At 128 bits, collisions are negligible.
_HASH_SEEDS = (0, 1)


def match_within_one_edit(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nearest ``candidate`` and its ``distance`` for each query ``text`` with a match.

    Candidates have ``text`` and ``candidate`` columns. Ties go to the smallest ``candidate``.

    Each blocking key encodes a prefix and a suffix around a single-character wildcard. Two texts
    share a key exactly when they are within one insertion, deletion or substitution. Each key keeps
    only its best candidate, so no match is missed and text pairs are never enumerated. Keys are
    hashes and texts are referenced by numeric ID, so the cost is linear in the text length.
    """
    indexed_queries = with_row_number(queries.select("text").distinct(), ["text"])
    indexed_candidates = with_row_number(
        candidates.select("text", "candidate"), ["candidate"]
    )
    best_per_key = (
        _build_blocking_keys(indexed_candidates)
        .groupBy("distance", "key")
        .agg(
            F.min("place").alias("of_all"),
            F.min(F.when(~F.col("is_shorter"), F.col("place"))).alias("of_longer"),
        )
    )
    # Two texts that both lack the wildcard character are equal, which the full-text key detects.
    match_id = F.when(F.col("is_shorter"), F.col("of_longer")).otherwise(
        F.col("of_all")
    )
    is_exact = F.col("distance") == 0
    nearest_id = F.coalesce(F.min(F.when(is_exact, match_id)), F.min(match_id)).alias(
        "choice"
    )
    # Spark estimates the keys at the size of the materialized texts and would broadcast them. There
    # are two keys per character, so force a sort-merge join.
    joined = (
        _build_blocking_keys(indexed_queries)
        .join(best_per_key.hint("merge"), ["distance", "key"])
        .where(match_id.isNotNull())
    )
    best_matches = materialize(
        joined.groupBy("place").agg(F.min("distance").alias("distance"), nearest_id)
    )
    candidate_lookup = indexed_candidates.selectExpr("place AS choice", "candidate")
    matches = lookup_join(best_matches, candidate_lookup, "choice", spread_by=["place"])
    return matches.join(indexed_queries, "place").select(
        "text", "distance", "candidate"
    )


def _build_blocking_keys(texts: DataFrame) -> DataFrame:
    """Return the blocking keys per text ID (``place``), with the ``distance`` each key implies.

    A key is the XOR of one hash per character. Characters before the wildcard are hashed with their
    offset from the start, and characters after it with their offset from the end.
    """
    position, length = F.col("at"), F.col("length")
    text_window = Window.partitionBy("place").orderBy("at")
    prefix_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def key_hash(seed: int, drop_character: bool) -> Column:
        start_hash = F.xxhash64(F.lit(seed), "character", position)
        end_hash = F.xxhash64(F.lit(seed), "character", position - length - 1)
        prefix_xor = F.coalesce(
            F.bit_xor(start_hash.bitwiseXOR(end_hash)).over(prefix_window), F.lit(0)
        )
        insertion_hash = F.bit_xor(end_hash).over(full_window).bitwiseXOR(prefix_xor)
        return insertion_hash.bitwiseXOR(end_hash) if drop_character else insertion_hash

    def key_struct(key_col: str, distance: Column, is_shorter: bool) -> Column:
        flag = F.lit(is_shorter).alias("is_shorter")
        return F.struct(
            F.col(key_col).alias("key"), distance.cast("int").alias("distance"), flag
        )

    # A sentinel adds a row for a wildcard at the end. Dropping it gives the full-text key.
    characters = F.posexplode(F.split(F.concat("text", F.lit("$")), "")).alias(
        "at", "character"
    )
    # Repartition before exploding, so the window does not need to shuffle individual characters.
    partitioned = spread(texts, "place").select(
        "place", "text", F.length("text").alias("length")
    )
    keyed = partitioned.select("place", "length", characters).withColumns(
        {
            "with_gap": F.struct(*(key_hash(seed, False) for seed in _HASH_SEEDS)),
            "without_character": F.struct(
                *(key_hash(seed, True) for seed in _HASH_SEEDS)
            ),
        }
    )
    keys = key_struct("with_gap", F.lit(1), True), key_struct(
        "without_character", position < length, False
    )
    return keyed.select("place", F.inline(F.array(*keys)))

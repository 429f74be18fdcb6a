"""Exact Hamming-distance self-join of 64-bit fingerprints using covering-code anchor points.

Every bit string is within the covering radius of some codeword, its home anchor. A string that
differs from it in ``t`` bits is within radius + ``t`` of that anchor. Each string is therefore
replicated to all anchors in that range and compared with the strings whose home anchor it is
(Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014).

Over all 64 bits, distance 3 would need about 10,000 replicas per fingerprint. However, one of the
two halves contains at most half of the differing bits, so the code is applied to each half. The
codewords are the strings whose set bit positions XOR to 0: a Hamming code with one free bit. It
has covering radius 1 and 2 ** 27 anchors, and distance 3 needs at most 34 replicas.
"""

import json
import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingwatch.llm.components import build_star_edges
from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import materialize

HALF_FINGERPRINT_BITS = 32
COVERING_RADIUS = 1
MAX_HAMMING_DISTANCE = 7

# Skewed anchors are split into tiles of about TILE_SIZE home by TILE_SIZE probe fingerprints.
TILE_SIZE = 1024

# A task compacts its matching pairs into star edges whenever it has buffered this many.
_MAX_BUFFERED_PAIRS = 1 << 19


def build_similarity_edges(
    fingerprints_df: DataFrame, distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build ``(node, parent)`` edges with the same connected components as all matching pairs.

    ``fingerprints_df`` must hold distinct ``fingerprint`` values. A pair matches if it differs in
    at most ``distance`` bits. Tasks emit star edges instead of pairs, so dense clusters stay cheap.
    """
    if not 0 <= distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_HAMMING_DISTANCE}")
    tiles_df = _build_tiles(assign_anchors(fingerprints_df, distance), tile_size)
    return tiles_df.mapInArrow(
        partial(_compare_tiles, distance), "node long, parent long"
    )


def assign_anchors(fingerprints_df: DataFrame, distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` in range, with an ``is_home`` flag."""
    low = F.expr("fingerprint & 4294967295")
    high = F.shiftrightunsigned("fingerprint", HALF_FINGERPRINT_BITS)
    halves_df = fingerprints_df.select(
        "*", F.posexplode(F.array(low, high)).alias("side", "half")
    )
    syndrome_table_json = json.dumps(
        _build_syndrome_table(COVERING_RADIUS + distance // 2)
    )
    flip_masks = F.from_json(F.lit(syndrome_table_json), "array<array<long>>")[
        _compute_syndrome(F.col("half"))
    ]
    anchor = F.col("half").bitwiseXOR(F.col("flip")) * 2 + F.col("side")
    assignments_df = halves_df.select(
        "*", F.posexplode(flip_masks).alias("nearness", "flip")
    )
    return assignments_df.select(
        "fingerprint", anchor.alias("anchor"), F.expr("nearness = 0 AS is_home")
    )


def _compute_syndrome(half: Column) -> Column:
    """Compute the XOR of the set bit positions, using one parity check per syndrome bit."""
    weights = [1 << shift for shift in range((HALF_FINGERPRINT_BITS - 1).bit_length())]
    parity_masks = {
        weight: sum(1 << bit for bit in range(HALF_FINGERPRINT_BITS) if bit & weight)
        for weight in weights
    }
    return sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * weight
        for weight, mask in parity_masks.items()
    )


def _build_syndrome_table(max_flips: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks to codewords within ``max_flips``, nearest first."""
    flip_masks = [[] for _ in range(HALF_FINGERPRINT_BITS)]
    for num_flips in range(max_flips + 1):
        for bits in combinations(range(HALF_FINGERPRINT_BITS), num_flips):
            flip_masks[reduce(operator.xor, bits, 0)].append(
                sum(1 << bit for bit in bits)
            )
    return flip_masks


def _build_tiles(assignments_df: DataFrame, tile_size: int) -> DataFrame:
    """Collect each tile's home (``residents``) and probe (``visitors``) fingerprints.

    Anchors that cannot produce a candidate pair are skipped.
    """
    home_count = F.count_if("is_home")
    probe_count = F.count("*")
    grids_df = assignments_df.groupBy("anchor").agg(
        F.ceil(home_count / tile_size).alias("height"),
        F.ceil(probe_count / tile_size).alias("width"),
        ((home_count > 0) & (probe_count > 1)).alias("can_meet"),
    )
    grids_df = materialize(grids_df.where("can_meet").drop("can_meet"))
    salt = F.xxhash64("fingerprint")
    home_row = F.pmod(salt, "height")
    probe_column = F.pmod(salt, "width")
    # Every fingerprint probes all tiles in one grid column. A home fingerprint is also replicated
    # to all tiles in one grid row, which the negative steps enumerate.
    steps = F.sequence(
        F.when(F.col("is_home"), -F.col("width")).otherwise(0), F.col("height") - 1
    )
    is_home_replica = F.col("step") < 0
    tile_row = F.when(is_home_replica, home_row).otherwise(F.col("step"))
    tile_column = F.when(is_home_replica, -1 - F.col("step")).otherwise(probe_column)
    return (
        lookup_join(assignments_df, grids_df, "anchor", spread_by=["fingerprint"])
        .withColumn("step", F.explode(steps))
        .groupBy("anchor", tile_row, tile_column)
        .agg(
            F.collect_list(F.when(is_home_replica, F.col("fingerprint"))).alias(
                "residents"
            ),
            F.collect_list(F.when(~is_home_replica, F.col("fingerprint"))).alias(
                "visitors"
            ),
        )
        .select("residents", "visitors")
    )


def _compare_tiles(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs, buffered_count = [], 0
    for batch in batches:
        for tile in zip(batch["residents"], batch["visitors"]):
            home_values, probe_values = (side.values.to_numpy() for side in tile)
            hamming_distances = np.bitwise_count(
                (home_values[:, None] ^ probe_values).view(np.uint64)
            )
            home_indices, probe_indices = np.nonzero(hamming_distances <= distance)
            pairs.append([home_values[home_indices], probe_values[probe_indices]])
            buffered_count += len(home_indices) + 1
            if buffered_count >= _MAX_BUFFERED_PAIRS:
                yield build_star_edges(*np.concatenate(pairs, axis=1))
                pairs, buffered_count = [], 0
    if pairs:
        yield build_star_edges(*np.concatenate(pairs, axis=1))

import random
from itertools import pairwise

import pytest

from swingwatch.llm.anchors import assign_anchors, build_similarity_edges
from swingwatch.llm.components import find_connected_components
from swingwatch.llm.simhash import drop_near_duplicates
from tests.llm import plain
from tests.llm.corpora import make_document, make_df, generate_text
from tests.support.compare import assert_same_rows, collect_by_key, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )


@pytest.mark.parametrize(
    "distance, tile_size", [(1, 1024), (3, 1024), (3, 3), (4, 1024)]
)
def test_similarity_edges_connect_all_pairs_within_hamming_distance(
    spark, distance, tile_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        centre = rng.getrandbits(64)
        for num_flips in rng.choices(range(6), k=4):
            fingerprints.add(
                (centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)))
                - 2**63
            )
    edges = rows(
        build_similarity_edges(
            make_fingerprints_df(spark, fingerprints), distance, tile_size
        )
    )
    expected_pairs = plain.find_hamming_pairs(
        {value: value for value in fingerprints}, distance
    )
    assert plain.connected_components(
        fingerprints, edges
    ) == plain.connected_components(fingerprints, expected_pairs)


def test_each_fingerprint_half_has_one_home_anchor_and_bounded_replication(spark):
    fingerprints = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(200)]
    assignments_df = assign_anchors(make_fingerprints_df(spark, fingerprints), 3)
    assert (
        assignments_df.where("is_home").count() == 2 * 200
        and assignments_df.count() <= 34 * 200
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    edges = rows(build_similarity_edges(make_fingerprints_df(spark, range(4096)), 3))
    assert len(edges) < 20 * 4096
    assert set(plain.connected_components(range(4096), edges).values()) == {0}


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    pairs = [*pairwise(chain), *((9999, leaf) for leaf in range(5000, 6000))]
    directed_edges = [(max(pair), min(pair)) for pair in pairs]
    edges_df = spark.createDataFrame(directed_edges, "node long, parent long")
    with settings(spark, NO_COALESCE_CONF):
        roots = collect_by_key(find_connected_components(edges_df), "node", "root")
    star_roots = dict.fromkeys([*range(5001, 6000), 9999], 5000)
    assert roots == dict.fromkeys(range(1, 1000), 0) | star_roots


def test_keeps_exactly_one_row_per_near_duplicate_cluster(spark):
    long_text = generate_text(1, 3000)
    expected = [
        make_document(4, long_text + " more"),
        make_document(7, None),
        make_document(None, generate_text(2)),
    ]
    duplicates = [
        make_document(5, long_text),
        make_document(6, long_text.upper()),
        make_document(None, long_text),
        make_document(8, " "),
    ]
    assert_same_rows(
        drop_near_duplicates(make_df(spark, expected * 2 + duplicates)), expected
    )

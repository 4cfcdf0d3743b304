import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm import jobs
from tillwatch.llm.components import find_component_roots
from tillwatch.llm.simhash import (
    near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    fingerprints,
    near_duplicate_groups,
)
from tillwatch.sources.tables import create_local_table

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_roots(
    simhashes: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    roots = {}
    for start in sorted(simhashes):
        frontier = [] if start in roots else [start]
        while frontier:
            node = frontier.pop()
            unvisited = simhashes.keys() - roots.keys()
            neighbours = [
                other
                for other in unvisited
                if ((simhashes[other] ^ simhashes[node]) & ALL_BITS).bit_count()
                <= max_distance
            ]
            roots |= dict.fromkeys(neighbours, start)
            frontier += neighbours
    return roots


def test_fingerprints_match_reference(spark):
    actual = collect_by_id(
        fingerprints(documents(spark, EDGE_CASE_TEXTS)), "fingerprint"
    )
    assert [actual[doc_id] & ALL_BITS for doc_id in sorted(actual)] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_distance(distance):
    for fixed_mask in (0, covering_masks(0, distance)[0]):
        masks, free_bits = covering_masks(fixed_mask, distance), [
            1 << bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert all(mask & fixed_mask == fixed_mask for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, distance)
        )


@pytest.mark.parametrize("bucket_size", [16, 1024])
def test_components_match_all_pairs_comparison_even_with_oversized_buckets(
    spark, bucket_size
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(1, 5)))
        for _ in range(900)
    ]
    simhashes = {rng.choice(centres) ^ mask for mask in flip_masks} | {5, 5 - 2**63}
    fingerprints_df = create_local_table(
        spark, zip(simhashes), {"fingerprint": "bigint"}
    )
    roots = dict(
        find_component_roots(
            near_duplicate_edges(fingerprints_df, 2, bucket_size)
        ).collect()
    )
    assert {
        value: roots.get(value, value) for value in simhashes
    } == reference_component_roots(dict(zip(simhashes, simhashes)))


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(500, 700)
    ]
    roots = find_component_roots(
        create_local_table(spark, edges, {"node": "bigint", "parent": "bigint"})
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 40)] + [
        (node, 500) for node in [*range(501, 700), 999]
    ]


def test_near_duplicate_job_matches_brute_force(spark, small_dir):
    texts = collect_by_id(jobs.read(spark, small_dir, "documents"), "text")
    simhashes = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: (f"{simhashes[doc_id]:016x}", root)
        for doc_id, root in reference_component_roots(simhashes).items()
    }
    assert (
        collect_by_id(
            jobs.find_near_duplicates(spark, small_dir), "fingerprint", "component_id"
        )
        == expected
    )
    assert len({root for _, root in expected.values()}) < len(expected)


def test_component_id_is_null_only_when_all_member_ids_are_null(spark):
    rows = [
        (None, generate_text(1, 30)),
        (7, generate_text(1, 30).upper()),
        (7, generate_text(1, 30).upper()),
        (None, generate_text(2, 30)),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert collect_row_counts(groups_df, "doc_id", "component_id") == {
        (None, 7): 1,
        (7, 7): 2,
        (None, None): 1,
    }


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_if_huge):
    near_duplicate = (200, EDGE_CASE_TEXTS[-1] + " and one more")
    docs_df = with_conflicting_columns(
        documents(spark, [near_duplicate, *EDGE_CASE_ROWS])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    blank_duplicates = {(1, EDGE_CASE_TEXTS[1]), (2, EDGE_CASE_TEXTS[2]), (None, None)}
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        set(EDGE_CASE_ROWS) - blank_duplicates, 1
    )

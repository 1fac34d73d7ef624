"""Tests for SimHash fingerprints, covering masks and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from meterlake.llm.components import connected_components
from meterlake.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, edge_case_rows, prose


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_component_roots(fingerprints):
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any(((value ^ other) % 2**64).bit_count() <= 3 for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: min(group) for group in groups for value in group}


def test_masks_cover_all_three_bit_differences_at_every_depth():
    parent_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not parent_mask >> bit & 1]) > 3
    ):
        masks = covering_masks(3, parent_mask)
        assert all(mask & parent_mask == parent_mask != mask for mask in masks)
        assert all(
            any(not mask & sum(1 << bit for bit in bits) for mask in masks)
            for bits in combinations(free_bits, 3)
        )
        parent_mask = masks[5]


@pytest.mark.parametrize("max_bucket", [4096, 12])
def test_bucket_splitting_preserves_connected_components(spark, max_bucket):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(2, 6)))
        for _ in range(400)
    ]
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    expected = {
        value: root
        for value, root in reference_component_roots(fingerprints).items()
        if value != root
    }
    assert 50 < len(expected) < len(fingerprints) - 50
    edges = find_spanning_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), 3, max_bucket
    )
    assert dict(rows_of(connected_components(edges))) == expected


def test_connected_components_map_chain_and_hub_graphs_to_minimum_node(spark):
    chain = random.Random(6).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (900, spoke) for spoke in range(500, 900)
    ]
    roots = dict(
        rows_of(
            connected_components(spark.createDataFrame(edges, "node long, root long"))
        )
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(501, 901), 500
    )


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = [
        (n, prose(n % 4, 600) + " " + prose(n, n)) for n in range(40)
    ] + edge_case_rows(5000)
    rows += [
        (50, "Two\x0bWORDS"),
        (51, "two words"),
        (52, "two\u00a0words"),
        (53, "É"),
        (54, "é"),
        (None, rows[1][1]),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = [reference_component_roots(fingerprints)[value] for value in fingerprints]
    ids_by_root = {
        root: [
            row[0]
            for row, row_root in zip(rows, roots)
            if row_root == root and row[0] is not None
        ]
        for root in roots
    }
    assert len(ids_by_root) < len(set(fingerprints))
    expected = [
        (row[0], value, min(ids_by_root[root], default=None))
        for row, value, root in zip(rows, fingerprints, roots)
    ]
    docs = make_corpus(spark, rows)
    assert_same_rows(rows_of(find_near_duplicate_groups(docs)), expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and set(rows_of(deduped_df)) <= set(
        rows_of(docs)
    )
    assert_same_rows(
        rows_of(deduped_df.select("doc_id")),
        [(min(ids, default=None),) for ids in ids_by_root.values()],
    )


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).count() == 0

"""Tests that spaced seeds find exactly the same overlaps as a brute-force comparison of all alignments."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from meterlake.llm import bloom
from meterlake.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, edge_case_rows, prose


def make_benchmark(spark, items):
    return (
        make_corpus(spark, items).drop("item_id").withColumnRenamed("doc_id", "item_id")
    )


def brute_force(text, items):
    words, covered_positions, matched_ids = (
        re.findall(r"\w+", (text or "").lower()),
        set(),
        set(),
    )
    for item_id, item_text in items:
        item_words = re.findall(r"\w+", (item_text or "").lower())
        for shift in range(-len(item_words), len(words)):
            matches = [
                pos
                for pos, word in enumerate(item_words, shift)
                if 0 <= pos < len(words) and words[pos] == word
            ]
            for start in matches:
                window = [pos for pos in matches if start <= pos < start + 13]
                if len(window) >= min(11, len(item_words) - (len(item_words) >= 7)):
                    covered_positions |= set(range(start, window[-1] + 1))
                    matched_ids.add(item_id)
    coverage_mask = "".join(
        "x" if pos in covered_positions else " " for pos in range(len(words))
    )
    spans = [
        {"start": match.start(), "end": match.end()}
        for match in re.finditer("x+", coverage_mask)
    ]
    return bool(spans), len(covered_positions), spans, sorted(matched_ids - {None})


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        (i, prose(("item", i), num_words))
        for i, num_words in enumerate([3, 8, 10, 11, 13, 25, 40, 40])
    ]
    items += [(None, prose("nameless", 20)), (20, None), (21, ""), items[5]]
    rows = []
    for i in range(120):
        passage, mutation_rate = (rng.choice(items)[1] or "").split(), rng.choice(
            [0, 0.1, 0.2, 0.4]
        )
        mutated = [
            "other" if rng.random() < mutation_rate else word.upper()
            for word in passage[rng.choice([0, 0, 4]) :]
        ]
        padding = [prose((i, side), rng.choice([0, 15])) for side in "ab"]
        rows.append((i, f"{padding[0]} {', '.join(mutated)}\n{padding[1]}"))
    expected = [(doc_id, *brute_force(text, items)) for doc_id, text in rows]
    assert 25 < sum(row[1] for row in expected) < 95
    assert_same_rows(
        rows_of(
            find_benchmark_overlaps(
                make_corpus(spark, rows), make_benchmark(spark, items)
            )
        ),
        expected,
    )


def test_overlaps_match_brute_force_for_items_with_shared_template(spark):
    rng = random.Random(2)
    template = prose("template", 9)
    items = [
        (n, f"{prose(('lead', n), n % 3)} {template} {prose(('rest', n), n % 7)}")
        for n in range(1, 21)
    ]
    rows = []
    for doc_id in range(100):
        mutated = [
            "other" if rng.random() < 0.15 else word
            for word in rng.choice(items)[1].split()
        ]
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id % 4)} {' '.join(mutated)} {prose(-doc_id, doc_id % 5)}",
            )
        )
    expected = [brute_force(text, items) for _, text in rows]
    assert 20 < sum(result[0] for result in expected) < 80
    for max_contexts in (0, 5, 1000):
        family = SeedFamily(max_contexts=max_contexts)
        actual = rows_of(
            find_benchmark_overlaps(
                make_corpus(spark, rows), make_benchmark(spark, items), family
            ).orderBy("doc_id")
        )
        for (_, *overlap, item_ids), (*expected_overlap, all_ids) in zip(
            actual, expected, strict=True
        ):
            assert overlap == expected_overlap
            assert item_ids[:1] == all_ids[:1] and set(item_ids) <= set(all_ids)


def test_seed_hit_does_not_fan_out_to_all_items_sharing_a_phrase(spark):
    template = " ".join(f"word{i}" for i in range(12))
    items = [(item_id, f"{template} question{item_id}") for item_id in range(2000)]
    docs = [(doc_id, f"{template} remark{doc_id}") for doc_id in range(50)]
    overlaps_df = find_benchmark_overlaps(
        make_corpus(spark, docs), make_benchmark(spark, items)
    )
    assert rows_of(overlaps_df.select("overlap_words", "item_ids")) == [(12, [0])] * 50


@pytest.mark.parametrize("family", [SeedFamily(), SeedFamily(max_contexts=0)])
def test_tolerates_any_two_substitutions_but_not_three(spark, family):
    item_words = [f"word{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if pos in positions else word for pos, word in enumerate(item_words)
        )
        for positions in substitutions
    ]
    overlaps_df = find_benchmark_overlaps(
        make_corpus(spark, enumerate(texts)),
        make_benchmark(spark, [(0, " ".join(item_words))]),
        family,
    )
    assert dict(rows_of(overlaps_df.select("doc_id", "contaminated"))) == {
        n: len(positions) == 2 for n, positions in enumerate(substitutions)
    }


@pytest.mark.parametrize("family", [SeedFamily(), SeedFamily(max_contexts=0)])
def test_substitution_tolerance_scales_with_short_item_length(spark, family):
    items = [
        (length, " ".join(f"item{length}word{pos}" for pos in range(length)))
        for length in range(1, 14)
    ]
    texts = []
    for length, item in items:
        for positions in [
            (),
            *combinations(range(length), 1),
            *combinations(range(length), 2),
        ]:
            texts.append(
                " ".join(
                    "other" if pos in positions else word
                    for pos, word in enumerate(item.split())
                )
            )
        texts += [
            f"{prose(length, 9)} {item} {prose(-length, 9)}",
            item.partition(" ")[2],
            item.rpartition(" ")[0],
        ]
    expected = [
        (doc_id, *brute_force(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert {item_id for row in expected for item_id in row[-1]} == set(range(1, 14))
    docs_df = make_corpus(spark, enumerate(texts))
    benchmark_df = make_benchmark(spark, items)
    assert_same_rows(
        rows_of(find_benchmark_overlaps(docs_df, benchmark_df, family)), expected
    )


def test_drops_docs_containing_short_item_and_warns_on_items_without_words(spark):
    # The question is synthetic.
    benchmark_df = make_benchmark(
        spark, enumerate(["Who built Lomuna?", None, "", "?!"])
    )
    docs_df = make_corpus(
        spark, enumerate(["Ask who built Lomuna, and when.", "Who built it?!"])
    )
    with pytest.warns(UserWarning, match="no words: 3"):
        assert rows_of(drop_contaminated(docs_df, benchmark_df).select("doc_id")) == [
            (1,)
        ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SeedFamily(masks=("11111111",))


def test_flags_edge_case_rows_independently_by_text(spark):
    leaked_texts = [prose("one"), prose("three"), prose("five")]
    docs_df = make_corpus(spark, edge_case_rows())
    benchmark_df = make_benchmark(spark, enumerate(leaked_texts))
    flags = rows_of(
        find_benchmark_overlaps(docs_df, benchmark_df).select("doc_id", "contaminated")
    )
    assert_same_rows(
        flags, [(doc_id, text in leaked_texts) for doc_id, text in edge_case_rows()]
    )
    clean_rows = [row for row in rows_of(docs_df) if row[1] not in leaked_texts]
    assert_same_rows(rows_of(drop_contaminated(docs_df, benchmark_df)), clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, prose(1))]
    assert (
        find_benchmark_overlaps(
            make_corpus(spark, []), make_benchmark(spark, rows)
        ).count()
        == 0
    )
    assert rows_of(
        find_benchmark_overlaps(make_corpus(spark, rows), make_benchmark(spark, []))
    ) == [(1, False, 0, [], [])]


def test_overloaded_bloom_filter_respects_size_limit_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BITS", 2**12)
    keys_df = spark.range(1000).select(xxhash64("id").alias("key"))
    bloom_filter = bloom.BloomFilter.of(keys_df, "key")
    assert bloom_filter.words.nbytes == 2**9
    assert (
        len(bloom_filter.passing(keys_df.toArrow()["key"].to_numpy().view(np.uint64)))
        == 1000
    )

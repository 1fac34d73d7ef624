"""Tests for tokenization against direct tokenizer output, and for packing against per-piece best-fit decreasing."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm.packing import assemble_sequences, pack_sequences, plan_slots
from meterlake.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from tests.brute_force import group_rows
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, edge_case_rows, prose, with_clashing_columns


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def gapless_loads(slots):
    """Return sorted token counts per sequence from (sequence, offset, length) rows, asserting no gaps or overlaps."""
    loads = []
    for pieces in group_rows(slots, 1).values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        loads.append(sum(lengths))
    return sorted(loads)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    slots = {}
    for (
        length,
        rank,
        first_sequence,
        num_sequences,
        slots_per_sequence,
        offset,
    ) in plan_slots(histogram, 24):
        for slot, (sequence, position) in enumerate(
            np.ndindex(num_sequences, slots_per_sequence), start=rank
        ):
            slots[length, slot] = (
                first_sequence + sequence,
                offset + position * length,
                length,
            )
    assert set(slots) == {
        (length, rank) for length, count in histogram.items() for rank in range(count)
    }
    assert gapless_loads(slots.values()) == best_fit_loads(
        Counter(histogram).elements(), 24
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, name):
    edge_case_texts = [
        "It's  e\u0301 \u0301x ΟΔΟΣ İ\x0b12\x1c3\u00a0z",
        "a<|endoftext|>b <|ENDOFTEXT|>",
        "a " * 63,
        "a " * 64,
    ]
    edge_case_texts += ["~", "a ~ b~ ~~"]
    rows = [*enumerate(edge_case_texts), *edge_case_rows(5000)]
    expected = []
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = [
            token_ids[start : start + 64] for start in range(0, len(token_ids), 64)
        ]
        expected += [
            (doc_id, index, 64 * index, len(piece), piece.tobytes())
            for index, piece in enumerate(pieces)
        ]
    assert_same_rows(
        rows_of(
            tokenize_into_pieces(
                make_corpus(spark, rows), resolve_tokenizer_path(name), 64
            )
        ),
        expected,
    )


def test_assigns_one_slot_per_row_regardless_of_partitioning(spark):
    rows = [(n, 7 if n % 2 else 1 + n * n % 31) for n in range(900)] + [
        (None, 32),
        (None, 5),
        (None, 5),
    ]
    pieces_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, length long")
    )
    columns = ("doc_id", "row", "sequence_id", "offset", "length")
    packed, repacked = (
        rows_of(pack_sequences(df, 32).select(*columns))
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert_same_rows(
        [(row[0], row[1], row[4]) for row in packed],
        [(doc_id, "row", length) for doc_id, length in rows],
    )
    assert gapless_loads([row[2:] for row in packed]) == best_fit_loads(
        [length for _, length in rows], 32
    )
    assert_same_rows(repacked, packed)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = make_corpus(spark, [(n, prose(n, 3 * n)) for n in range(30)])
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path("word_bpe_49k.json"), 64
    )
    actual = [
        (
            segment.doc_id,
            segment.piece,
            sequence.ids[4 * segment.offset : 4 * (segment.offset + segment.length)],
        )
        for sequence in assemble_sequences(pack_sequences(pieces_df, 64)).collect()
        for segment in sequence.segments
    ]
    assert_same_rows(actual, rows_of(pieces_df.select("doc_id", "piece", "ids")))


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_sequences(
            tokenize_into_pieces(
                make_corpus(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
            )
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            spark.createDataFrame([(None,), (0,), (9,), (8,)], "length long"), 8
        )

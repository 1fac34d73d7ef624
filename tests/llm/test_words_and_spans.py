"""Tests for the text utilities shared by several operators."""

import random
import re

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sequence, transform

from meterlake.llm import spans
from meterlake.llm.batches import chunk_by_bytes
from meterlake.llm.corpus import coerce_text
from meterlake.llm.words import plain_words, surface_words


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(alphabet="abAÉé7 \n.!雲𝒳\u0301", max_size=20), min_size=1, max_size=6
    )
)
def test_words_map_one_to_one_to_hashes(texts):
    word_pattern = r"雲|[[\p{L}\p{M}\p{N}]--雲]+"
    for tokenize, pattern, normalize in (
        (plain_words, word_pattern, str.lower),
        (surface_words, word_pattern + "|[.!]+", str),
    ):
        expected = [
            regex.findall(pattern, normalize(text), flags=regex.V1) for text in texts
        ]
        hashes, offsets = tokenize(pa.array(texts))
        assert list(offsets[1:] - offsets[:-1]) == [len(words) for words in expected]
        words = [word for doc_words in expected for word in doc_words]
        assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_chunk_by_bytes_covers_all_texts_in_bounded_chunks():
    texts = pa.array(["a" * size for size in (4, 4, 4, 50, 0, 0, 3)])
    assert [(chunk.start, chunk.stop) for chunk in chunk_by_bytes(texts, 10)] == [
        (0, 3),
        (3, 4),
        (4, 7),
    ]


def test_replaces_invalid_utf8_bytes(spark):
    assert (
        spark.sql("SELECT CAST(x'61ff62' AS string) AS text")
        .select(coerce_text())
        .first()[0]
        == "a\ufffdb"
    )


def test_finds_and_replaces_matches_by_code_point_offset(spark):
    texts = ["", "none", "12", "𝒳 1\ufeff22 é333", "7 " * 128, "7 " * 1000]
    matches_col = spans.find_matches(col("text"), "[0-9]+")
    masked_col = spans.replace(
        col("text"),
        transform(matches_col, lambda span: span.withField("replacement", lit("#"))),
    )
    df = spark.createDataFrame(zip(texts), "text string")
    for text, matches, masked_text in df.select(
        "text", matches_col, masked_col
    ).collect():
        assert [tuple(span) for span in matches] == [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", text)
        ]
        assert masked_text == re.sub("[0-9]+", "#", text)


def test_merged_spans_cover_the_same_positions(spark):
    rng = random.Random(0)
    cases = [
        sorted(
            (pos, pos + rng.randint(1, 9)) for pos in rng.choices(range(80), k=count)
        )
        for count in range(20)
    ]
    df = spark.createDataFrame(zip(cases), "spans array<struct<start: int, end: int>>")
    for input_spans, merged in df.select("spans", spans.merge(col("spans"))).collect():
        coverage = "".join(
            "x" if any(start <= pos < end for start, end in input_spans) else " "
            for pos in range(99)
        )
        assert [tuple(span) for span in merged] == [
            match.span() for match in re.finditer("x+", coverage)
        ]


def test_lookup_returns_value_or_null_for_missing_key(spark):
    tables = [[(key, -key) for key in range(1, 2 * size, 2)] for size in range(19)]
    df = spark.createDataFrame(
        zip(tables), "entries array<struct<key: int, value: int>>"
    )
    values_col = transform(
        sequence(lit(0), lit(40)), lambda key: spans.look_up(col("entries"), key)
    )
    for entries, values in df.select("entries", values_col).collect():
        assert values == [dict(entries).get(key) for key in range(41)]

"""Find, merge and replace text spans using only built-in Spark functions.

A span is a struct with zero-based code point offsets `start` (inclusive) and `end` (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, where Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan starting from zero. The result has one more element than `values`.

    `combine` must be associative. The scan doubles its stride at each step because appending would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(
        concat(array(lit(0)), values),
        lambda items: aggregate(_powers_of_two(items), items, scan_step),
    )


def look_up(entries: Column, key: Column) -> Column:
    """Binary search an array of structs sorted by `key` and return the matching `value`, or null.

    This avoids the linear scan of a Spark map lookup.
    """

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(entries, index + step)["key"] <= target, index + step
            ).otherwise(index)

        def get_matching_value(index: Column) -> Column:
            return when(
                get(entries, index)["key"] == target, get(entries, index)["value"]
            )

        return aggregate(
            reverse(_powers_of_two(entries)), lit(0), advance, get_matching_value
        )

    return let(key, binary_search)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with their `value`.

    `pattern` must not match the empty string.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = running(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)),
            lambda a, b: a + b,
        )
        matches = zip_with(
            values,
            F.slice(ends, 2, size(values)),
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so that `slice_fixed_width` can slice it without scanning from the start."""
    return encode(text, "UTF-32")


def slice_fixed_width(
    encoded: Column, start: Column, end: Column | None = None
) -> Column:
    """Decode a slice of `encode_fixed_width` output.

    `end` defaults to the end of the text. Out-of-range offsets are clamped.
    """
    start = greatest(start, lit(0))
    length = F.length(encoded) if end is None else greatest(end - start, lit(0)) * 4
    # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    return decode(
        concat(lit(_BYTE_ORDER_MARK), substring(encoded, start * 4 + 1, length)),
        "UTF-32",
    )


def replace(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its `replacement`. Spans must be sorted by `start`.

    Overlapping spans are replaced together, using the first span's replacement.
    """

    def rewrite(encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            preceding_text = slice_fixed_width(encoded, max_ends[index], span["start"])
            return when(
                span["start"] >= max_ends[index],
                concat(preceding_text, span["replacement"]),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_fixed_width(encoded, element_at(max_ends, -1)),
        )

    rewritten = let(
        encode_fixed_width(text),
        lambda encoded: let(
            running_max_ends(spans), lambda max_ends: rewrite(encoded, max_ends)
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def merge(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Spans must be sorted by `start`."""

    def merge_sorted(items: Column, max_ends: Column) -> Column:
        def build_span(group_start: Column, next_group_start: Column) -> Column:
            end = max_ends[coalesce(next_group_start, size(items))]
            return struct(items[group_start]["start"].alias("start"), end.alias("end"))

        group_starts = transform(
            items,
            lambda item, index: when(
                (index == 0) | (item["start"] > max_ends[index]), index
            ),
        )
        return let(
            array_compact(group_starts),
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), build_span
            ),
        )

    return let(
        spans,
        lambda items: let(
            running_max_ends(items), lambda max_ends: merge_sorted(items, max_ends)
        ),
    )


def format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's `fields` with colons."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


def running_max_ends(spans: Column) -> Column:
    """Return the maximum `end` of all preceding spans for each span, followed by the overall maximum."""
    return running(transform(spans, lambda span: span["end"]), greatest)


def _powers_of_two(items: Column) -> Column:
    """Return the powers of two from 1 up to the size of `items`."""
    return transform(
        sequence(lit(0), F.length(F.bin(size(items))) - 1),
        lambda bit: F.pow(2, bit).cast("int"),
    )

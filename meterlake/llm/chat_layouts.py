"""Normalise chat data from different layouts into canonical turns using each record's schema fingerprint.

A record's fingerprint is the hash of its nested field paths. Each new fingerprint is matched once against the
declared layouts, and the layout's mapping then runs as a Spark expression. A new source only needs a declared layout.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from xxhash import xxh64_hexdigest

from meterlake.llm.batches import make_text_udf
from meterlake.llm.corpus import coerce_text
from meterlake.operators.joins import semi_join, anti_join
from meterlake.operators.ranking import number_rows
from meterlake.storage.scratch import materialize


@dataclass(frozen=True)
class FixedTurn:
    """One fixed-role turn read from the `text` field. A non-empty `addition` field is appended after a blank line."""

    role: str
    text: str
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.text}

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.text)
        extra_texts = (
            [nullif(_extract_text(record, self.addition), lit(""))]
            if self.addition
            else []
        )
        turn = array(_make_turn(lit(self.role), concat_ws("\n\n", text, *extra_texts)))
        return (
            when(text.isNotNull(), turn).otherwise(array()) if self.optional else turn
        )


@dataclass(frozen=True)
class ListedTurns:
    """One turn per element of the `items` array. `role` and `text` are paths within an element."""

    items: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        def build_turn(item: Column) -> Column:
            role = _extract_text(item, self.role)
            mapped_roles = (
                when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            )
            return _make_turn(
                coalesce(*mapped_roles, role), _extract_text(item, self.text)
            )

        return transform(
            try_variant_get(record, f"$.{self.items}", "array<variant>"), build_turn
        )


@dataclass(frozen=True)
class Layout:
    """A named record-to-turns mapping. Paths use `.` for objects and `[]` for arrays; array texts are concatenated."""

    name: str
    parts: tuple[FixedTurn | ListedTurns, ...]

    def fits(self, paths: set[str]) -> bool:
        return all(part.required_paths() <= paths for part in self.parts)

    def turns(self, record: Column) -> Column:
        return concat(*(part.turns(record) for part in self.parts))


_SYSTEM = FixedTurn("system", "system", optional=True)
LAYOUTS = (
    Layout(
        "message_blocks", (_SYSTEM, ListedTurns("messages", "role", "content[].text"))
    ),
    Layout("messages", (_SYSTEM, ListedTurns("messages", "role", "content"))),
    Layout(
        "dialogue",
        (
            _SYSTEM,
            ListedTurns(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "content_parts",
        (ListedTurns("contents", "role", "parts[].text", {"model": "assistant"}),),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            FixedTurn("user", "instruction", "input"),
            FixedTurn("assistant", "output"),
        ),
    ),
    Layout(
        "response",
        (
            _SYSTEM,
            FixedTurn("user", "instruction", "context"),
            FixedTurn("assistant", "response"),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM, FixedTurn("user", "prompt"), FixedTurn("assistant", "completion")),
    ),
    Layout(
        "question",
        (_SYSTEM, FixedTurn("user", "question"), FixedTurn("assistant", "answer")),
    ),
)


def with_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` (`role`, `text`) columns derived from the JSON string in `record`.

    The first layout whose required paths are all present is used; extra fields are ignored. Null roles and texts
    become empty strings. No rows are dropped: if no layout matches, `layout` and `turns` are null and the fingerprint
    identifies records sharing the unknown schema. For null or invalid JSON, the fingerprint is null too. Records over
    Spark's 128 MB variant limit match no layout. Existing columns with these names are replaced.
    """

    def detect_layouts(texts: pa.Array) -> pa.Array:
        layout_cache: dict[str | None, str | None] = {None: None}
        fingerprints = []
        for paths in map(field_paths, texts.to_pylist()):
            fingerprint = (
                None if paths is None else xxh64_hexdigest(json.dumps(sorted(paths)))
            )
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = next(
                    (layout.name for layout in layouts if layout.fits(paths)), None
                )
            fingerprints.append(fingerprint)
        columns = [
            pa.array(values, pa.string())
            for values in (fingerprints, map(layout_cache.get, fingerprints))
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "layout"])

    layout_udf = make_text_udf(
        records.sparkSession,
        detect_layouts,
        "struct<fingerprint: string, layout: string>",
    )
    parsed_df = records.drop("fingerprint", "layout", "turns").select(
        struct("*").alias("row"),
        layout_udf(coerce_text("record")).alias("schema"),
        _parse_variant(coerce_text("record")).alias("parsed"),
    )
    layout_name = when(col("parsed").isNotNull(), col("schema.layout"))
    turns = coalesce(
        *(
            when(layout_name == layout.name, layout.turns(col("parsed")))
            for layout in layouts
        )
    )
    return parsed_df.select(
        "row.*", "schema.fingerprint", layout_name.alias("layout"), turns.alias("turns")
    )


def records_from_turn_rows(
    turns_df: DataFrame, turns_per_record: int = 1000
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into records in the "messages" layout.

    Returns `conv_id`, `part` and `record`. Conversations longer than `turns_per_record` are split into parts to bound
    group size; concatenating the formatted parts gives the full conversation. Every input row becomes a turn.
    Ties on `turn` are broken by role and text, null turn numbers sort last, and null IDs form one conversation.
    """
    message = struct(coerce_text("role").alias("role"), coerce_text().alias("content"))
    entry = struct(isnull("turn").alias("unnumbered"), "turn", message.alias("message"))
    entries = turns_df.select("conv_id", entry.alias("entry"))
    long_conv_ids = materialize(
        entries.groupBy("conv_id").count().filter(col("count") > turns_per_record)
    )
    short_convs = anti_join(entries, long_conv_ids, ["conv_id"]).withColumn(
        "part", lit(0)
    )
    # A materialized unique ID breaks ties between duplicate rows so the sort can spread them across tasks.
    tiebreaker = monotonically_increasing_id()
    long_convs = materialize(
        semi_join(entries, long_conv_ids, ["conv_id"]).withColumn("copy", tiebreaker)
    )
    numbered_df = number_rows(long_convs, ["entry", "copy"], within=["conv_id"])
    parts = short_convs.union(
        numbered_df.selectExpr(
            "conv_id", "entry", f"(row_no - 1) div {turns_per_record}"
        )
    )
    record = to_json(
        struct(sort_array(collect_list("entry"))["message"].alias("messages"))
    )
    return parts.groupBy("conv_id", "part").agg(record.alias("record"))


def field_paths(record: str) -> set[str] | None:
    """Return the paths to all scalar values in a JSON string, or None if it cannot be parsed."""
    try:
        return set(_iter_json_paths(json.loads(record), ""))
    except (ValueError, RecursionError):
        return None


def _iter_json_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _iter_json_paths(child, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for element in value:
            yield from _iter_json_paths(element, f"{path}[]")
    else:
        yield path


def _parse_variant(record: Column) -> Column:
    """Parse the record as a variant. Avoids `parse_json`, which rejects string values over 20 million characters."""
    json_array = concat(lit("["), record, lit("]"))
    return get(
        from_json(json_array, "array<variant>", {"maxStringLen": str(2**31 - 1)}), 0
    )


def _extract_text(value: Column, path: str) -> Column:
    head, _, rest = path.partition("[].")
    string_value = try_variant_get(value, f"$.{head}", "string")
    if not rest:
        return string_value
    elements = try_variant_get(value, f"$.{head}", "array<variant>")
    return coalesce(
        array_join(transform(elements, lambda item: _extract_text(item, rest)), ""),
        string_value,
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )

"""Render normalized chat turns as training text with a loss mask, and parse the rendered text."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from meterlake.llm import spans


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, the role, `text_start`, the text and `turn_end`.

    Roles and texts are escaped so they cannot inject a delimiter or one of the `reserved` control strings used by other
    templates: a backslash is inserted after its first character, and backslashes are doubled. `unescape` is the inverse.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters and may hold no backslash"
            )
        markers = self.controls[:3]
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError("a marker's first character may not recur in any marker")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def render(
        self,
        chats_df: DataFrame,
        loss_role: str = "assistant",
        learn_turn_end: bool = False,
    ) -> DataFrame:
        """Derive `formatted` and `loss_spans` from the `turns` column, overwriting any columns with those names.

        The spans cover the text of each `loss_role` turn, plus its end marker if `learn_turn_end` is set. Null roles
        and texts are treated as empty. An empty `turns` array yields an empty string, and null `turns` yields nulls.
        """

        def format_turn(turn: Column) -> Column:
            role, text = (
                self.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
            )
            rendered = concat(
                lit(self.turn_start),
                role,
                lit(self.text_start),
                text,
                lit(self.turn_end),
            )
            return struct(
                rendered.alias("whole"),
                when(turn["role"] == loss_role, length(text)).alias("learned"),
            )

        def build_loss_span(turn: Column, end_offset: Column) -> Column:
            text_end = end_offset - len(self.turn_end)
            end = end_offset if learn_turn_end else text_end
            return struct((text_end - turn["learned"]).alias("start"), end.alias("end"))

        turns = col("formatted")
        offsets = spans.running(
            transform(turns["whole"], lambda text: length(text)), lambda a, b: a + b
        )
        turn_spans = zip_with(turns, F.slice(offsets, 2, size(turns)), build_loss_span)
        return chats_df.withColumn(
            "formatted", transform("turns", format_turn)
        ).withColumns(
            {
                "formatted": array_join(turns["whole"], ""),
                "loss_spans": F.filter(
                    turn_spans, lambda span: span["start"].isNotNull()
                ),
            }
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(rendered: Column) -> Column:
            fields = split(
                substr(rendered, lit(len(self.turn_start) + 1)),
                re.escape(self.text_start),
            )
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated."""

        def extract_segments(encoded: Column) -> Column:
            escaped = transform(
                loss_spans,
                lambda span: spans.slice_fixed_width(
                    encoded, span["start"], span["end"]
                ),
            )
            return transform(escaped, self.unescape)

        return array_join(
            spans.let(spans.encode_fixed_width(formatted), extract_segments), ""
        )

    def escape(self, text: Column) -> Column:
        prefix_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *prefix_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

"""Synthetic training data for bootstrapping a secret scanner until real labelled findings are available.

Each snippet inserts a generated value into a typical line of prose, code or configuration. Values follow either a
publicly known key format or a format that commonly causes false positives.
"""

from __future__ import annotations

import json
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    from_json,
    lit,
    pmod,
    replace,
    sequence,
    size,
    transform,
    xxhash64,
)

from meterlake.llm.secret_candidates import DICTIONARY

type Shape = list[dict[str, object]]


def _some_of(
    choices: str | list[str], min_count: int, max_count: int | None = None
) -> Shape:
    """Build a shape that samples `min_count` to `max_count` items from `choices`. Concatenate shapes with `+`."""
    return [
        {
            "pieces": list(choices),
            "counts": list(range(min_count, (max_count or min_count) + 1)),
        }
    ]


def _one_of(*choices: str) -> Shape:
    return _some_of(list(choices), 1)


class _SnippetSpec(NamedTuple):
    """Value shapes, line templates and paths whose combinations all share one `is_secret` label."""

    is_secret: bool
    shapes: list[Shape]
    lines: list[str]
    paths: list[str]


_HEX = digits + "abcdef"
_BASE62 = ascii_letters + digits
_BASE64 = ascii_letters + digits + "+/"
_SYLLABLES = [
    onset + ending
    for onset in ["", *"b ch d l r st th".split()]
    for ending in "a en it ou ung".split()
]
_PUNCTUATION = _some_of([""] * 24 + list(".!?#*$"), 3)

_HEX_STRINGS = [
    _some_of(_HEX, 12, 40) + _PUNCTUATION,
    _some_of(_HEX, 32, 64),
    _some_of(_HEX.upper(), 16, 40) + _PUNCTUATION,
    _some_of(_HEX, 8) + (_one_of("-") + _some_of(_HEX, 4)) * 4 + _some_of(_HEX, 8),
]
_RANDOM_STRINGS = [
    _some_of(_BASE62, 20, 64),
    _some_of(_BASE64, 30, 86) + _one_of("", "=", "=="),
]
_PASSWORDS = [
    _some_of(_BASE62 + "!#$%*", 8, 20),
    _some_of(ascii_lowercase + digits, 12, 32),
    _some_of([syllable.title() for syllable in _SYLLABLES], 2, 3)
    + _some_of(digits, 2, 4)
    + _one_of("", "!", "$"),
]
_ISSUED_KEYS = [
    _one_of("AKIA", "ASIA") + _some_of(ascii_uppercase + "234567", 16),
    _one_of("AKIA", "ASIA") + _some_of(ascii_uppercase, 16),
    _one_of("ghp_", "gho_", "github_pat_", "glpat-", "npm_", "hf_")
    + _some_of(_BASE62, 20, 40),
    _one_of("sk_live_", "rk_live_", "sk-", "AIza") + _some_of(_BASE62, 24, 48),
    _one_of("xoxb-", "xoxp-")
    + (_some_of(digits, 10, 13) + _one_of("-")) * 2
    + _some_of(_BASE62, 24),
    (_one_of("eyJ") + _some_of(_BASE62, 20, 60) + _one_of(".")) * 2
    + _some_of(_BASE62 + "-_", 43),
    _one_of("-----BEGIN PRIVATE KEY-----\n")
    + (_some_of(_BASE64, 64) + _one_of("\n")) * 3
    + _one_of("-----END PRIVATE KEY-----"),
]
_WORDS = [
    _some_of(_SYLLABLES, 3, 7) + _PUNCTUATION,
    _some_of([syllable.upper() for syllable in _SYLLABLES], 6, 10),
    _some_of([syllable.upper() for syllable in _SYLLABLES] + list("NRST"), 7, 12),
    _one_of(*DICTIONARY)
    + _some_of([word.title() for word in DICTIONARY], 1, 5)
    + _one_of("", "", "2", "V1", "64"),
    _one_of(*DICTIONARY)
    + _some_of([separator + word for word in DICTIONARY for separator in "_-./"], 1, 5),
    _one_of("YOUR", "MY", "$APP", "${APP")
    + _some_of([f"_{word.upper()}" for word in DICTIONARY], 1, 4),
    _one_of("", "", "ghp_", "sk-") + _some_of("x", 8, 40),
    _some_of("*", 6, 20),
]
_NUMBERS = [
    _some_of(digits, 6, 20),
    _some_of(digits, 1, 4) + (_one_of("-", ".") + _some_of(digits, 2, 4)) * 3,
]

_SECRET_LINES = [
    'token = "%s"',
    "password=%s",
    "api_key: %s",
    '"client_secret": "%s",',
    "export DB_PASSWORD='%s'",
    "Authorization: Bearer %s",
    "postgres://admin:%s@db.host/app",
]
_IDENTIFIER_LINES = [
    "commit %s",
    "sha256: %s",
    'checksum = "%s"',
    '"request_id": "%s",',
    "key_id=%s",
    "public_key=%s",
]
_PLAIN_LINES = ['name = "%s"', "color: %s", "ref=%s"]
_PROSE_LINES = ["%s", "as it says in %s and then", "the key %s."]
_PLACEHOLDER_LINES = ['example_token = "%s"', "password=%s # dummy value"]

_LOW_RISK_PATHS = ["tests/test_client.py", "docs/setup.md", "package-lock.json"]
_PATHS = ["", "", "", "src/client.py", "blog/post", ".env", "deploy/values.yaml"]

_SNIPPET_SPECS = [
    _SnippetSpec(True, _HEX_STRINGS, _SECRET_LINES, _PATHS + _LOW_RISK_PATHS[:2]),
    _SnippetSpec(
        True, _RANDOM_STRINGS + _PASSWORDS, _SECRET_LINES, _PATHS + _LOW_RISK_PATHS[:2]
    ),
    _SnippetSpec(
        True,
        _ISSUED_KEYS,
        _SECRET_LINES + _PLAIN_LINES + ["key_id=%s"],
        _PATHS + _LOW_RISK_PATHS,
    ),
    _SnippetSpec(True, _ISSUED_KEYS + _RANDOM_STRINGS, _PROSE_LINES, _PATHS),
    _SnippetSpec(True, _HEX_STRINGS + _RANDOM_STRINGS, _PLACEHOLDER_LINES, _PATHS),
    _SnippetSpec(
        False,
        _HEX_STRINGS + _RANDOM_STRINGS,
        _PLACEHOLDER_LINES + _PLAIN_LINES,
        _LOW_RISK_PATHS,
    ),
    _SnippetSpec(
        False,
        _HEX_STRINGS + _RANDOM_STRINGS,
        _IDENTIFIER_LINES,
        _PATHS + _LOW_RISK_PATHS,
    ),
    _SnippetSpec(
        False, _HEX_STRINGS + _NUMBERS, _PLAIN_LINES + _PROSE_LINES[:2], _PATHS
    ),
    _SnippetSpec(False, _WORDS, _SECRET_LINES, _PATHS + _LOW_RISK_PATHS),
    _SnippetSpec(False, _WORDS + _NUMBERS, _PLAIN_LINES + _IDENTIFIER_LINES, _PATHS),
    _SnippetSpec(False, _WORDS + _NUMBERS, _PROSE_LINES, _PATHS),
]
_SNIPPET_SPECS_TYPE = (
    "array<struct<is_secret: boolean, shapes: array<array<struct<pieces: array<string>, counts: array<int>>>>, "
    "lines: array<string>, paths: array<string>>>"
)


def generate_synthetic_snippets(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate snippets with columns `text`, `path`, `planted` (the inserted value) and `is_secret` (its label)."""

    def choose(options: Column, *salt: Column | str) -> Column:
        return options[pmod(xxhash64("id", lit(seed), *map(lit, salt)), size(options))]

    def generate_segment(segment: Column, segment_index: Column) -> Column:
        positions = sequence(lit(1), choose(segment["counts"], "count", segment_index))
        return array_join(
            transform(
                positions, lambda pos: choose(segment["pieces"], segment_index, pos)
            ),
            "",
        )

    specs = from_json(
        lit(json.dumps([spec._asdict() for spec in _SNIPPET_SPECS])),
        _SNIPPET_SPECS_TYPE,
    )
    sampled_specs = spark.range(count, numPartitions=1).withColumn(
        "case", choose(specs, "case")
    )
    return sampled_specs.select(
        "case.is_secret",
        choose(col("case.paths"), "path").alias("path"),
        choose(col("case.lines"), "line").alias("line"),
        array_join(
            transform(choose(col("case.shapes"), "shape"), generate_segment), ""
        ).alias("planted"),
    ).select(
        replace("line", lit("%s"), "planted").alias("text"),
        "path",
        "planted",
        "is_secret",
    )

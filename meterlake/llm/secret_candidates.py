"""Strings that might be secrets, and the features by which a forest judges them. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from meterlake.llm import spans

# Common words of prose, identifiers and placeholders. A random key contains hardly any of them.
DICTIONARY = """
    access account address admin api app application array auth base bucket buffer build cache change check class
    client cloud code config connection content context controller count create credential current data database
    default delete demo dev directory document dummy element email empty enabled enter env environment error event
    example factory fake false field file filter first form format from function get goes group handler header here
    hidden home host http image index info input insert instance internal item key length level list load local login
    main manager message method mode model module name network new none null number object option order output page
    parameter password path placeholder port private process production project property provider public query read
    redacted remote replace request required resource response result return sample secret server service session set
    settings size source state status storage store string system table test text the this time todo token true type
    undefined update url user value variable version view with write your
""".split()

# How keys of well-known issuers begin.
_ISSUER_PREFIXES = r"A[KS]IA[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_|npm_|SG\.|eyJ|-----BEGIN"
# Names for a secret, names for something that merely looks random, and words that mark a stand-in.
_SECRET_NAMES = "pass|pwd|secret|token|key|auth|bearer|credential"
_IDENTIFIER_NAMES = r"sha|md5|hash|commit|checksum|digest|etag|integrity|rev|version|uuid|guid|public|id(?![a-z])"
_PLACEHOLDER_WORDS = "example|sample|dummy|fake|placeholder"
# Parts of paths where keys are seldom real, and of paths where they often are.
_LOW_RISK_PATHS = r"test|fixture|mock|example|docs?/|readme|lock|\.sum"
_CONFIG_PATHS = r"\.env|config|settings|secret|credential|deploy|\.ya?ml|\.properties"

_PADDING = r"(?:={1,2}+(?![^\s\"',;]))?+(?![=:])"
_PRIVATE_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:(?:\s|\\n)*+[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:(?:\s|\\n)*+[A-Za-z0-9+/=]*+(?:\s|\\n)*+-----END [A-Z ]{0,24}PRIVATE KEY-----)?"
)
_URL_USER = r"://[^\s:/@]{1,64}+:"
_ASSIGNMENT = r"[=:][ \t]*+"
_CANDIDATE = "|".join(
    [
        _PRIVATE_KEY_BLOCK,
        _URL_USER + r"[^\s/@]{3,128}+(?=@)",
        _ASSIGNMENT + r"[\"'](?![\w+]*+://)[^\s\"']{6,}+(?=[\"'])",
        _ASSIGNMENT + r"(?!//)[^\s\"',;&<>()=:]{6,}+" + _PADDING,
        r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++(?:\.[\w-]{16,}+)*+"
        + _PADDING,
    ]
)
_CANDIDATE_PREFIX = rf"^(?:{_URL_USER}|{_ASSIGNMENT}[\"']?)"
_CONTEXT_CHARS = 48


def candidates(text: Column) -> Column:
    """Private key blocks, passwords in URLs, assigned values and long tokens that are no plain words.

    Each is a span with its `value` and the text `before` and `after` it. Most are harmless.
    """

    def candidate(encoded: Column, end: Column, value: Column) -> Column:
        start = end - F.length(value)
        return struct(
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
            spans.slice_fixed_width(encoded, start - _CONTEXT_CHARS, start).alias(
                "before"
            ),
            spans.slice_fixed_width(encoded, end, end + _CONTEXT_CHARS).alias("after"),
        )

    def with_context(found: Column, encoded: Column) -> Column:
        def of_match(match: Column) -> Column:
            value = regexp_replace(match["value"], _CANDIDATE_PREFIX, "")
            return spans.let(value, lambda bare: candidate(encoded, match["end"], bare))

        return transform(found, of_match)

    def if_any(found: Column) -> Column:
        described = spans.let(
            spans.encode_fixed_width(text), lambda encoded: with_context(found, encoded)
        )
        return when(size(found) > 0, described).otherwise(array())

    return spans.let(spans.find_matches(text, _CANDIDATE), if_any)


def features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """What the forest sees of a candidate. No feature is null."""
    value, before, after, path = (
        coalesce(column, lit("")) for column in (value, before, after, path)
    )
    length = greatest(F.length(value), lit(1))

    def runs(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def share(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def named(names: str) -> Column:
        return before.rlike(rf"(?i)(?:{names})[\w-]*+(?: is)?\W{{0,6}}\z")

    measured = {
        "length": length,
        "class_transitions": runs("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "letter_digit_transitions": runs("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "vowel_transitions": runs("(?i)[aeiou]+"),
        "repeats": runs(r"(.)(?=\1)"),
        "digit_share": share("[0-9]+"),
        "upper_share": share("[A-Z]+"),
        "hex_share": share("[0-9a-fA-F]+"),
        "separator_share": share("[-_./]+"),
        "dictionary_coverage": share(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "issuer_prefix": value.rlike(f"^(?:{_ISSUER_PREFIXES})"),
        "harmless_path": path.rlike(f"(?i){_LOW_RISK_PATHS}"),
        "config_path": path.rlike(f"(?i){_CONFIG_PATHS}"),
        "assigned": before.rlike(rf"{_ASSIGNMENT}[\"']?\z"),
        "secret_name": named(_SECRET_NAMES)
        | before.rlike(rf"{_URL_USER}\z") & after.startswith("@"),
        "identifier_name": named(_IDENTIFIER_NAMES),
        "stand_in_nearby": concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![@.])(?:{_PLACEHOLDER_WORDS})"
        ),
    }
    return {name: column.cast("double") for name, column in measured.items()}

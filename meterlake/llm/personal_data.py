"""Information-theoretic PII sanitization (Sánchez, Batet and Viejo, 2013) using only built-in Spark functions.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. Masking them is not enough
if another term in the document, such as a rare name, allows re-identification. Corpus statistics identify such terms:

    information(entity)     = -log p(entity)
    disclosure(entity, term) = log (p(entity, term) / (p(entity) * p(term)))

Probabilities are relative document frequencies. A term is risky if its disclosure (pointwise mutual information, PMI)
reaches a configured fraction of the entity's information content. It is then generalized to a prefix, or redacted if
the prefix could also disclose too much. Co-occurrence is measured per document, regardless of distance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    isnull,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from meterlake.llm import spans
from meterlake.llm.corpus import select_texts
from meterlake.session import apply_default_conf
from meterlake.storage.scratch import intermediates, materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[removed]"
_TERM_CHAR = r"[\p{L}\p{M}\p{N}]"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalizing risky terms.

    Attributes:
        threshold: Fraction of an entity's information content at which a term's disclosure is considered risky.
        min_texts: Minimum number of distinct texts in which the term and entity must co-occur. With 1, a term unique to
            one text counts as identifying. Higher values leave such terms unmasked and protect only recurring entities.
        stem_length: Number of leading characters to keep when generalizing a term.
    """

    threshold: float = 0.9
    min_texts: int = 1
    stem_length: int = 3


@dataclass(frozen=True)
class Detector:
    """Regex detector for one entity type. `cue` is a cheap prefilter pattern that every match must contain."""

    kind: str
    cue: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_card(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = substring(reversed_digits, position, 1)
            doubled = translate(digit, "0123456789", "0246813579")
            return acc + when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        checksum = aggregate(
            sequence(lit(1), length(reversed_digits)), lit(0), add_digit
        )
        return when(
            length(reversed_digits).between(14, 19), checksum % 10 == 0
        ).otherwise(False)

    return spans.let(reverse(_extract_digits(value)), passes_luhn)


# Lookbehinds and possessive quantifiers don't affect matches; they avoid quadratic time and stack overflow on long runs.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        lambda value: value,
    ),
    Detector("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    Detector(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits
    ),
)
DEFAULT_POLICY = DisclosurePolicy()


def sanitize(docs: DataFrame, policy: DisclosurePolicy = DEFAULT_POLICY) -> DataFrame:
    """Mask protected entities in each document, along with every occurrence of a term that could disclose them.

    Returns one row per input row: `doc_id`, `sanitized_text`, and `spans` (`start`, `end`, `kind`, `replacement`)
    sorted by start, then by kind in DETECTORS order with terms last. Documents without entities are unchanged, and null
    text is treated as empty. IDs are passed through and may be null or duplicated; duplicate rows count separately.
    """
    apply_default_conf(docs.sparkSession)
    texts = select_texts(docs).withColumn("mentions", _detect_mentions(col("text")))
    pii_docs = materialize(
        texts.filter(size("mentions") > 0).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    with intermediates() as scope:
        risky_terms = scope.keep(
            _find_risky_terms(texts.select("text"), pii_docs, policy)
        )
    annotated = pii_docs.join(risky_terms, "row", "left").select(
        "doc_id", "text", _redaction_spans().alias("spans")
    )
    sanitized = annotated.select(
        "doc_id",
        spans.replace(col("text"), col("spans")).alias("sanitized_text"),
        "spans",
    )
    return sanitized.union(
        texts.filter(size("mentions") == 0).select("doc_id", "text", array())
    )


def _detect_mentions(text: Column) -> Column:
    """Return validated matches from all detectors. `entity` hashes the canonical value, so it ignores formatting."""

    def run_detector(priority: int, detector: Detector) -> Column:
        def make_mention(match: Column) -> Column:
            entity_hash = xxhash64(
                lit(detector.kind), detector.canonical(match["value"])
            )
            span = _make_span(match, priority, detector.kind, lit(f"[{detector.kind}]"))
            return struct(span.alias("span"), entity_hash.alias("entity"))

        valid = F.filter(
            spans.find_matches(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        return when(text.rlike(detector.cue), transform(valid, make_mention)).otherwise(
            array()
        )

    return concat(
        *(
            run_detector(priority, detector)
            for priority, detector in enumerate(DETECTORS)
        )
    )


def _find_risky_terms(
    texts: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return `replacements`, sorted by term, for each `row` of `pii_docs` that contains risky terms."""
    num_docs = lit(float(texts.count()))
    terms = texts.select(explode(_extract_terms(col("text"))).alias("term"))
    terms = terms.groupBy("term").agg(count("*").alias("with_term"))
    terms = materialize(terms.filter(col("with_term") >= policy.min_texts))
    terms = terms.withColumn("stem", substring("term", 1, policy.stem_length))
    # Upper bound: a stem is at least as frequent as its most frequent term, and PMI cannot exceed self-information.
    stems = terms.groupBy("stem").agg(
        log2(num_docs / F.max("with_term")).alias("most_stem_disclosure")
    )
    pairs = materialize(_candidate_pairs(pii_docs, terms, num_docs, policy))
    risky_pairs = (
        pairs.groupBy("group", "with_entity", "limit", "term", "with_term", "stem")
        .agg(count("*").alias("with_both"), count_distinct("text_hash").alias("texts"))
        .filter(
            (col("texts") >= policy.min_texts)
            & _reaches_pmi_threshold(col("with_both"), num_docs)
        )
        .join(stems, "stem")
    )
    stem_is_safe = (col("most_stem_disclosure") < col("limit")) & (
        col("stem") != col("term")
    )
    replacement = when(F.min(stem_is_safe), concat("stem", lit("*"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    doc_terms = (
        pairs.select("row", "group", "term")
        .join(risky_pairs, ["group", "term"])
        .groupBy("row", "term", "stem")
    )
    entries = doc_terms.agg(
        struct(col("term").alias("key"), replacement.alias("value")).alias("entry")
    )
    return entries.groupBy("row").agg(
        sort_array(collect_list("entry")).alias("replacements")
    )


def _candidate_pairs(
    pii_docs: DataFrame, terms: DataFrame, num_docs: Column, policy: DisclosurePolicy
) -> DataFrame:
    """Return the (entity group, term) pairs that co-occur in each document.

    A pair is pruned only if the term is too frequent to reach the PMI threshold even if it occurs in every group row.
    """
    doc_terms = pii_docs.select("row", xxhash64("text").alias("text_hash"), "text")
    doc_terms = doc_terms.select(
        "row", "text_hash", explode(_extract_terms(col("text"))).alias("term")
    )
    pairs = doc_terms.join(terms, "term").join(
        _entity_groups(pii_docs, num_docs, policy), "row"
    )
    return pairs.filter(_reaches_pmi_threshold(col("with_entity"), num_docs))


def _entity_groups(
    pii_docs: DataFrame, num_docs: Column, policy: DisclosurePolicy
) -> DataFrame:
    """Return each row's entity groups. Entities in the same set of rows share risky terms, so they form one group."""
    doc_entities = pii_docs.select(
        "row", explode(array_distinct("mentions.entity")).alias("entity")
    )
    row_set_hash = bit_xor(xxhash64("row"))
    entities = doc_entities.groupBy("entity").agg(
        row_set_hash.alias("group"), count("*").alias("with_entity")
    )
    # Spark applies skew join optimization to frequent entities only if the other side is materialized.
    groups = (
        doc_entities.join(materialize(entities), "entity").drop("entity").distinct()
    )
    return groups.withColumn(
        "limit", policy.threshold * log2(num_docs / col("with_entity"))
    ).filter("limit > 0")


def _reaches_pmi_threshold(joint_count: Column, num_docs: Column) -> Column:
    return log2(num_docs * joint_count / col("with_entity") / col("with_term")) >= col(
        "limit"
    )


def _redaction_spans() -> Column:
    """Return the spans to redact: all entity mentions, plus risky terms that do not start inside a mention."""

    def make_term_span(match: Column) -> Column:
        return _make_span(
            match,
            len(DETECTORS),
            TERM_KIND,
            spans.look_up(col("replacements"), lower(match["value"])),
        )

    def drop_overlapping_terms(sorted_spans: Column) -> Column:
        return spans.let(
            spans.running_max_ends(sorted_spans),
            lambda ends: F.filter(
                sorted_spans,
                lambda span, i: (span["kind"] != TERM_KIND)
                | (span["start"] >= ends[i]),
            ),
        )

    term_spans = transform(
        spans.find_matches(col("text"), f"{_TERM_CHAR}++"), make_term_span
    )
    risky_spans = F.filter(term_spans, lambda span: span["replacement"].isNotNull())
    sorted_spans = sort_array(
        concat(
            "mentions.span",
            when(isnull("replacements"), array()).otherwise(risky_spans),
        )
    )
    return transform(
        spans.let(sorted_spans, drop_overlapping_terms),
        lambda span: span.dropFields("order"),
    )


def _make_span(match: Column, priority: int, kind: str, replacement: Column) -> Column:
    fields = {
        "start": match["start"],
        "order": lit(priority),
        "end": match["end"],
        "kind": lit(kind),
    }
    return struct(
        *(value.alias(name) for name, value in fields.items()),
        replacement.alias("replacement"),
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(f"{_TERM_CHAR}++"), 0))

"""Tests for PII detection and sanitization against plain Python. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

from meterlake.llm.personal_data import DisclosurePolicy, sanitize
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, executed_plan, edge_case_rows, prose


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def entity_spans(text):
    candidates = [
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in candidates if RULES[kind][1](match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def run_sanitize(spark, texts, policy=DisclosurePolicy()):
    return (
        sanitize(make_corpus(spark, enumerate(texts)), policy)
        .orderBy("doc_id")
        .collect()
    )


def test_entities_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        " ",
        "-",
        "+",
        "0",
        "00255",
        "256",
        "10.0.0.1",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-9999", "1.2", "(", "x", "𝒳", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(600)]
    texts += ["a@b.c_d@e.f", "+378282246310005", "1.2.3.4.5.6.7.8", "0.00.000.0255"]
    texts += ["1 " * 30_000, "a@b" + ".c" * 30_000]
    for text, row in zip(texts, run_sanitize(spark, texts), strict=True):
        assert [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "term"
        ] == entity_spans(text)


def test_risky_terms_match_brute_force(spark):
    rng = random.Random(4)
    policy = DisclosurePolicy(threshold=0.6, min_texts=2)
    mentions = [
        f"{name} at {name[:2]}@mail.test" for name in ("quincy", "zelda", "yorick")
    ] + ["", "", "", "", "zelda"]
    texts = [
        f"{prose((n, 0), 12)} {rng.choice(mentions)} {prose((n, 1), 12)}"
        for n in range(150)
    ]
    texts += texts[:5]
    terms_by_doc = [list(re.finditer(r"\w+", text)) for text in texts]
    cooccurrences = [
        {
            (text[start:end], term[0])
            for _, start, end in entity_spans(text)
            for term in terms
        }
        for text, terms in zip(texts, terms_by_doc)
    ]
    term_doc_freq = Counter(
        term for terms in terms_by_doc for term in {match[0] for match in terms}
    )
    entity_doc_freq = Counter(
        entity for pairs in cooccurrences for entity in dict(pairs)
    )

    def is_risky(entity, term):
        matching_texts = [
            text for text, pairs in zip(texts, cooccurrences) if (entity, term) in pairs
        ]
        pmi = math.log2(
            len(texts)
            * len(matching_texts)
            / entity_doc_freq[entity]
            / term_doc_freq[term]
        )
        return len(set(matching_texts)) >= 2 and pmi >= 0.6 * math.log2(
            len(texts) / entity_doc_freq[entity]
        )

    risky_by_doc = [
        {term for entity, term in pairs if is_risky(entity, term)}
        for pairs in cooccurrences
    ]
    assert "quincy" in set().union(*risky_by_doc) and "ba" not in set().union(
        *risky_by_doc
    )
    for text, terms, risky_terms, row in zip(
        texts,
        terms_by_doc,
        risky_by_doc,
        run_sanitize(spark, texts, policy),
        strict=True,
    ):
        non_entity_terms = [
            t
            for t in terms
            if not any(start <= t.start() < end for _, start, end in entity_spans(text))
        ]
        term_spans = [
            (span.start, span.end) for span in row.spans if span.kind == "term"
        ]
        assert term_spans == [
            term.span() for term in non_entity_terms if term[0] in risky_terms
        ]


def test_generalizes_risky_terms_with_common_stems_and_removes_others(spark):
    texts = ["Write to Marzipane Xqz at m@mail.test, or MARZIPANE at +378282246310005."]
    texts += ["write to the market or stay at home"] * 30
    pii_row, *clean_rows = run_sanitize(spark, texts)
    assert (
        pii_row.sanitized_text
        == "Write to mar* [removed] at [email], or mar* at [phone]."
    )
    assert {(row.sanitized_text, len(row.spans)) for row in clean_rows} == {
        (texts[1], 0)
    }


def test_masks_rare_name_far_from_entity(spark):
    filler = "and so on " * 500
    pii_row, *_ = run_sanitize(spark, [f"Xqz {filler}m@mail.test"] + [filler] * 30)
    assert pii_row.sanitized_text == f"[removed] {filler}[email]"


def test_counts_cooccurrences_at_any_distance_for_recurring_entity(spark):
    filler = "and so on " * 50
    rows = run_sanitize(
        spark, [f"Xqz {filler * gap}m@mail.test" for gap in range(4)] + [filler] * 30
    )
    assert [row.sanitized_text for row in rows[:4]] == [
        f"[removed] {filler * gap}[email]" for gap in range(4)
    ]


def test_preserves_row_count_and_clean_text_on_edge_cases(spark):
    pii_rows = [
        (None, "10.0.0.1"),
        (None, "10.0.0.2"),
        (7, "10.0.0.1"),
        (7, "10.0.0.1"),
        (8, "x " * 50_000 + "a@b.c"),
    ]
    result_df = sanitize(make_corpus(spark, edge_case_rows() + pii_rows))
    expected = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    expected += [
        (doc_id, re.sub(r"10\S+", "[ip]", text).replace("a@b.c", "[email]"))
        for doc_id, text in pii_rows
    ]
    assert_same_rows(rows_of(result_df.select("doc_id", "sanitized_text")), expected)
    assert not re.search("Python|Pandas|Arrow", executed_plan(result_df))
    assert sanitize(make_corpus(spark, [])).count() == 0


def test_fully_sanitizes_long_contact_list(spark):
    contact_list = " ".join(f"n{i} u{i}@mail.test" for i in range(10_000))
    row, *_ = run_sanitize(spark, [contact_list, "mail test"])
    assert row.sanitized_text == " ".join(["[removed] [email]"] * 10_000)

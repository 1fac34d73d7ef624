"""Tests for the secret scanner on inputs that differ from its training data. All credentials here are fake."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col, size, when

from meterlake.llm.secret_examples import generate_synthetic_snippets
from meterlake.llm.secret_scan import (
    REDACTION_PLACEHOLDER,
    SecretScanner,
    generate_synthetic_findings,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_corpus, executed_plan, edge_case_rows


def random_string(length, alphabet=ascii_letters + digits, seed=0):
    return "".join(random.Random(length + seed).choices(alphabet, k=length))


HEX = "0123456789abcdef"
KEY_BLOCK = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(64)}\n{random_string(64)}\nQQ==\n-----END RSA PRIVATE KEY-----"
LEAKS = {
    "𝒳 AUTH_TOKEN = '{}' and so on": random_string(40, HEX),
    "run it with --password={} please": random_string(18, HEX),
    "SERVICE_SECRET_ACCESS_KEY={}": random_string(40),
    "they pasted {} into the chat": "AKIA" + random_string(16, ascii_uppercase),
    "url=mysql://root:{}@10.0.0.1/shop": random_string(14),
    "clone with {}.": "ghp_" + random_string(36),
    "here:\n{}\nthanks": KEY_BLOCK,
}
HARMLESS = [
    f"fixed in commit {random_string(40, HEX)}",
    f"md5 = {random_string(32, HEX)}",
    'password = "your_password_here"',
    "api_key = settings.default_api_key",
    "class AbstractRequestHandlerFactory extends DefaultConnectionManager",
    "Note: internationalization of DONAUDAMPFSCHIFFFAHRT, order 4111111111111111",
    "see https://docs.example.org/guide/getting-started/installation",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(generate_synthetic_findings(spark))


def test_redacts_secrets_and_ignores_false_positives(spark, scanner):
    texts = [line.format(value) for line, value in LEAKS.items()] + HARMLESS
    scanned_df = scanner.scan(make_corpus(spark, enumerate(texts)))
    rows = scanned_df.orderBy("doc_id").collect()
    assert [row.redacted_text for row in rows] == [
        line.format(REDACTION_PLACEHOLDER) for line in LEAKS
    ] + HARMLESS
    assert [
        text[span.start : span.end]
        for text, row in zip(texts, rows)
        for span in row.secrets
    ] == [*LEAKS.values()]
    assert all(row.candidate_count for row in rows)
    assert not re.search("Python|Pandas|Arrow|UDF", executed_plan(scanned_df))


def test_classifies_held_out_snippets(spark, scanner):
    snippets = generate_synthetic_snippets(spark, 1500, seed=1).withColumn(
        "doc_id", col("is_secret")
    )
    correctness_df = scanner.scan(snippets, path="path").select(
        col("doc_id") == (size("secrets") > 0)
    )
    assert sum(is_correct for (is_correct,) in rows_of(correctness_df)) > 0.97 * 1500


def test_learns_path_features_from_labelled_findings(spark, scanner):
    rows = [(n, f'token = "{random_string(30, seed=n)}"') for n in range(80)]
    docs = make_corpus(
        spark,
        rows,
        file=["tests/data.py" if n % 2 else "src/main.py" for n in range(80)],
    )
    label = when(col("doc_id") < 60, col("path") == "src/main.py")
    retrained_scanner = SecretScanner.fit(
        scanner.findings(docs, "file").withColumn("is_secret", label)
    )
    counts_df = retrained_scanner.scan(docs, "file").select("doc_id", size("secrets"))
    assert dict(rows_of(counts_df)) == {n: 1 - n % 2 for n in range(80)}
    with pytest.raises(ValueError, match="both secrets and false positives"):
        SecretScanner.fit(generate_synthetic_findings(spark, 50).where("is_secret"))


def test_redaction_changes_only_secrets_in_edge_case_rows(spark, scanner):
    secret = "AKIA" + random_string(16, ascii_uppercase)
    rows = edge_case_rows() + [
        (None, secret),
        (5, "word " * 40_000 + secret),
        (6, "=:" * 50_000),
        (7, 'a="' * 30_000),
    ]
    docs = make_corpus(spark, rows, source=[None] * len(rows))
    redacted_df = scanner.redact(docs, "source")
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text and text.replace(secret, REDACTION_PLACEHOLDER), *rest)
        for doc_id, text, *rest in rows_of(docs)
    ]
    assert_same_rows(rows_of(redacted_df), expected)
    assert rows_of(scanner.scan(make_corpus(spark, [(None, None)]))) == [
        (None, 0, [], "")
    ]
    assert scanner.scan(make_corpus(spark, [])).count() == 0

"""Tests for secret scanning. All keys and passwords in this file are fake."""

import hashlib
import random
import string

import pytest
from pyspark.sql.functions import col

from cohortlens.llm import jobs
from cohortlens.llm.secret_scan import SecretScanner, find_secrets, redacted
from tests.llm.support import (
    EDGE_CASE_ROWS,
    Corpus,
    assert_columns_preserved,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_results_equal


def scan_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end]) for span in SecretScanner().scan(text)
    ]


def make_random_key(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.mark.parametrize(
    "text, expected",
    [
        ('API_KEY" : "abc123";', [("assign", 'API_KEY" : "abc123')]),
        ("password=abc12", []),
        ("token=token: abcdefgh", []),
        ("ſecret=abcdefgh to\u212aen=abcdefgh", []),
        ("AKIA" + "A" * 15, []),
        ("xAKIA" + "A" * 16, [("access", "AKIA" + "A" * 16)]),
        ("a" * 23 + " " + "0" * 24, [("hex", "0" * 24)]),
        (
            "secret=" + "0f" * 12,
            [("assign", "secret=" + "0f" * 12), ("hex", "0f" * 12)],
        ),
    ],
)
def test_pattern_boundary_cases(text, expected):
    assert scan_secrets(text) == expected


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
@pytest.mark.parametrize("length", [20, 40, 64, 900])
def test_random_strings_are_flagged_only_in_sensitive_context(alphabet, length):
    for seed in range(20):
        key = make_random_key(seed, length, alphabet)
        filler = make_random_text(seed, 30).replace("k", "q").replace("p", "q")
        assert scan_secrets(f"{filler} Authorization: Bearer {key} {filler}") == [
            ("novel", key)
        ]
        assert scan_secrets(f"{filler} checksum {key} {filler}") == []


@pytest.mark.parametrize(
    "text",
    [
        "the key is xxxxxxxx1xxxxxxxx1xxxxxxxx1",
        "key 0123456789abcdefghijklmnopqrstuvwxyz",
        "the key is in settings.DATABASE_ROOT_CREDENTIAL",
        "def v2_s3_md5_reader(): pass\nprivate_key = v2_s3_md5_reader_x",
    ],
)
def test_ignores_strings_predictable_from_dictionary_or_surrounding_code(text):
    assert scan_secrets(text) == []


@pytest.mark.parametrize(
    "line_break", ["\n", "\r\n", "\n    ", "\n// ", "\\n", '\\n" +\n  "']
)
@pytest.mark.parametrize("last_length", [2, 8, 15, 16, 64])
def test_redacts_every_line_of_multiline_key(line_break, last_length):
    alphabet = string.ascii_letters + string.digits + "+/"
    lines = [
        make_random_key(seed, length, alphabet)
        for seed, length in enumerate([64] * 24 + [last_length])
    ]
    trailing_text = line_break.join(
        ["-----END PRIVATE KEY-----", "and so on " * 6, make_random_key(99, 64)]
    )
    text = line_break.join(["-----BEGIN PRIVATE KEY-----", *lines, trailing_text])
    matches = [match for _, match in scan_secrets(text)]
    assert len(matches) == len(lines) and all(map(str.endswith, matches, lines))
    assert SecretScanner().redact(text, "").endswith(trailing_text)


def test_key_scan_skips_pem_headers_and_stops_before_trailing_text():
    lines = [make_random_key(seed, 64) for seed in range(3)]
    headers = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nComment: made up for this test alone\n"
    for trailing_text in ("Thanks", "settings.DATABASE_ROOT_NAME"):
        assert scan_secrets("\n".join([headers, *lines, trailing_text])) == [
            ("novel", line) for line in lines
        ]


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("length", [16, 32, 200])
def test_long_single_case_strings_are_classified_by_novelty(alphabet, length):
    for seed in range(20):
        key = make_random_key(seed, length, alphabet)
        assert scan_secrets(f"Bearer {key}") == [("novel", key)]
    assert (
        scan_secrets(f"Bearer {alphabet[-1] * 2 * length}")
        == scan_secrets("the key responsibilities are")
        == []
    )


def test_dictionary_is_configurable_and_repeated_key_is_still_flagged():
    text = "signing key q7_zk9_hsm4_slot2_ref"
    assert SecretScanner().scan(text) and not SecretScanner(
        identifiers=("q7_zk9_hsm4_slot2",)
    ).scan(text)
    key = make_random_key(1, 32)
    assert scan_secrets(f"key {key} and again key {key}") == [("novel", key)] * 2


def test_job_counts_match_reference_sql(spark, corpus):
    expected = corpus.stated("secret_pattern_counts")
    assert_results_equal(
        jobs.secret_spans(spark, corpus.folder).select(expected.column_names), expected
    )


def test_spans_use_code_point_offsets_at_end_of_long_text(spark, tmp_path):
    text = "😀" * 300_000 + f" passwd=abcdef key {make_random_key(2, 20)}"
    source = Corpus.written(tmp_path, documents=make_documents(spark, [(1, text)]))
    (row,) = jobs.secret_spans(spark, source.folder).collect()
    assert row.spans == "assign:300001:300014,novel:300019:300039"
    assert row.base_sha256 == hashlib.sha256(b"assign:300001:300014").hexdigest()


def test_redaction_merges_overlapping_spans_and_preserves_nulls(spark):
    docs_df = make_documents(
        spark, enumerate([None, "", "plain", "a token=" + "0f" * 12 + " b"])
    )
    assert [row[0] for row in docs_df.select(redacted(col("text"))).collect()] == [
        None,
        "",
        "plain",
        "a [REDACTED] b",
    ]


def test_handles_invalid_utf8_and_null_type_column(spark):
    invalid_utf8_df = spark.sql("SELECT string(X'FF') || ' passwd=abcdef' AS text")
    assert find_secrets(invalid_utf8_df).select("secrets").first()[0] == [
        ("assign", 2, 15, None)
    ]
    assert find_secrets(spark.sql("SELECT NULL AS text")).first().secrets == []


def test_handles_edge_case_rows(spark):
    scanned_df = find_secrets(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert [row.secrets for row in scanned_df.collect()] == [[]] * len(EDGE_CASE_ROWS)
    assert_columns_preserved(scanned_df, "secrets")
    assert find_secrets(make_documents(spark, [])).collect() == []

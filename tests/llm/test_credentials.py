"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from balcao.llm.credentials import find_secrets, redact_secrets
from balcao.llm.queries import secret_scan
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    create_documents_df,
    create_df_with_conflicting_columns,
    write_corpus,
)
from tests.support.frames import collect_multiset, collect_by_key, get_physical_plan

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp/ForThe+Test0123456789/NotARealKey"

# Expected (kind, value) findings for each input text.
EXPECTED_LINKS = {
    "user=alice": [],
    "password: hunter2": [],
    "host = db.example.org:5432 user=alice": [],
    f"see {FAKE_SECRET_KEY}": [],
    "user=alice password: hunter2": [("login", "alice"), ("password", "hunter2")],
    f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
        ("access", FAKE_ACCESS_KEY_ID),
        ("opaque", FAKE_SECRET_KEY),
    ],
    "😀 host=db.example.org:5432\npwd='a!b@c'": [
        ("host", "db.example.org:5432"),
        ("password", "a!b@c"),
    ],
    "mysql://bob:pw1@db.example.org/x": [
        ("url", "mysql://bob:pw1@db.example.org/x"),
        ("url_password", "pw1"),
    ],
    "user=alice password=longenoughtobestrong": [
        ("login", "alice"),
        ("assign", "longenoughtobestrong"),
    ],
    "user=alice\n \npassword: hunter2": [],
    "[one]\nuser=alice\n[two]\npassword: hunter2": [],
    f"user=alice{' ' * 296}pwd=hunter2": [("login", "alice"), ("password", "hunter2")],
    f"user=alice{' ' * 297}pwd=hunter2": [],
}


def find_strong_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_strong_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"\"' :=\n😀é",
        "TOKEN",
        "secret=",
        "api_key: ",
        "toKen=",
        "AKIA",
        "AB12CD34",
    ]
    fragments += ["0a1b2c3d"]
    rows = [(100 + n, "".join(rng.choices(fragments, k=200))) for n in range(200)]
    rows += [
        (99, "0123456789abcdef " * 3000),
        *make_edge_case_rows(f"token = '{'5f' * 9}' {FAKE_ACCESS_KEY_ID}"),
    ]
    scan_df = secret_scan(
        spark, write_corpus(tmp_path, documents=(DOCUMENTS_SCHEMA, rows))
    )

    expected = Counter()
    for doc_id, text in rows:
        spans = find_strong_spans(text)
        counts = [
            sum(span.startswith(k) for span in spans)
            for k in ("assign", "access", "hex")
        ]
        expected[
            doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()
        ] += 1
    assert collect_multiset(scan_df, *scan_df.columns[:5]) == expected
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(scan_df)
    )


def test_assignment_span_starts_at_key_and_precedes_nested_spans(spark, tmp_path):
    rows = [(1, f"😀 user=alice Token: '{'5f' * 8}'")]
    result = secret_scan(
        spark, write_corpus(tmp_path, documents=(DOCUMENTS_SCHEMA, rows))
    ).first()
    assert result.spans == "login:7:12,assign:13:37,hex:21:37"
    assert result.base_sha256 == hashlib.sha256(b"assign:13:37,hex:21:37").hexdigest()


@pytest.fixture(scope="module")
def linked(spark_at_scale):
    return collect_by_key(
        find_secrets(create_documents_df(spark_at_scale, EXPECTED_LINKS)),
        "doc_id",
        "spans",
    )


@pytest.mark.parametrize(("number", "text"), list(enumerate(EXPECTED_LINKS)))
def test_weak_matches_require_nearby_complementary_match_in_same_scope(
    linked, number, text
):
    assert [
        (span.kind, text[span.start : span.end]) for span in linked[number]
    ] == EXPECTED_LINKS[text]
    assert all(span.linked for span in linked[number])


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark):
    secret = "😀 token={0}.tail and {0}".format("0f" * 10)
    masked = "😀 token=* and *"
    rows = make_edge_case_rows(secret)
    expected = [
        (doc_id, text and text.replace(secret, masked)) for doc_id, text in rows
    ]
    redacted_df = redact_secrets(
        create_df_with_conflicting_columns(spark, rows), mask="*"
    )
    assert collect_multiset(redacted_df) == collect_multiset(
        create_df_with_conflicting_columns(spark, expected)
    )

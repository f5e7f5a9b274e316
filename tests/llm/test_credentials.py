"""All credentials, names and hosts in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

from adtally.llm.credentials import (
    DETECTORS,
    SCOPE_BREAK,
    SECRET,
    redact_secrets,
    scan_secrets,
)
from adtally.llm.queries import secret_spans
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    extract_original_rows,
    table,
    write_corpus,
)
from tests.support import to_multiset

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789ab" * 2
OPAQUE = "MadeUp0" * 5
FRAGMENTS = [
    *(
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:-1],
        OPAQUE,
        f'token = "{HEX}"',
        "PASSWORD: abcdef",
    ),
    *(
        "passwd=abcde",
        "token=token: abcdefg",
        "api_key'='a+b/c_d",
        "ſecret=abcdefg",
        "pwd=hunt",
    ),
    *(
        "user=ann",
        "client_id: app-1",
        "postgres://db.example.com:5432/x",
        "host = example.com",
    ),
    *("😀é", "\n", "\n\n", "\n[other]", "plain words", "-" * 25),
]


def generate_mixed_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        rng.choice(["", " "]).join(rng.choices(FRAGMENTS, k=12)) for _ in range(count)
    ]


def brute_force_findings(text: str, max_distance: int) -> tuple:
    scope_breaks = [match.start() for match in re.finditer(SCOPE_BREAK, text)]
    candidates = sorted(
        (
            match.start(),
            i,
            match.end(),
            sum(pos <= match.start() for pos in scope_breaks),
            detector,
        )
        for i, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.least_chars
    )
    strong_spans = [
        (start, end) for start, _, end, _, detector in candidates if not detector.weak
    ]
    candidates = [
        candidate
        for candidate in candidates
        if not (
            candidate[4].weak
            and any(
                start <= candidate[0] and candidate[2] <= end
                for start, end in strong_spans
            )
        )
    ]
    findings = []
    for start, _, end, scope, detector in candidates:
        linked_roles = {
            other_detector.role
            for other_start, _, other_end, other_scope, other_detector in candidates
            if other_scope == scope
            and (detector.role == SECRET) != (other_detector.role == SECRET)
            and max(start - other_end, other_start - end) <= max_distance
        }
        if linked_roles or not detector.weak:
            findings.append(
                (
                    start,
                    end,
                    detector.kind,
                    detector.role,
                    detector.weak,
                    tuple(sorted(linked_roles)),
                )
            )
    return tuple(findings)


def test_interval_join_matches_brute_force(spark):
    texts = [*generate_mixed_texts(300), f"{ACCESS} {OPAQUE} " * 300]
    rows = make_edge_case_documents() + [
        (i % 200 or None, text, None, None) for i, text in enumerate(texts)
    ]
    actual = [
        (
            row.doc_id,
            tuple((*finding[:5], tuple(finding.linked_to)) for finding in row.findings),
        )
        for row in scan_secrets(table(spark, "documents", rows * 2), reach=20).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [(row[0], brute_force_findings(row[1] or "", 20)) for row in rows] * 2
    )


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        OPAQUE: [],
        "user=ann at https://example.com": [],
        f"{OPAQUE} pwd=hunt": [],
        f"{ACCESS}{' ' * 200}{OPAQUE}": ["access", "opaque"],
        f"{ACCESS}{' ' * 201}{OPAQUE}": ["access"],
        f"{ACCESS}\n\n{OPAQUE}": ["access"],
        "[one]\nuser=ann\n[two]\npwd=hunt": [],
        "host=db.example.com;uid=ann;pwd=hunt": ["endpoint", "account", "passcode"],
    }
    rows = sorted(scan_secrets(documents(spark, list(expected))).collect())
    assert [[finding.kind for finding in row.findings] for row in rows] == list(
        expected.values()
    )


def test_redaction_masks_overlapping_findings_once_and_preserves_other_data(spark):
    redacted_by_input = {
        f'😀 token = "{HEX}" for user=ann.\n\nuser=bob': '😀 *" for *\n\nuser=bob',
        ACCESS: "*",
        "plain words": "plain words",
        None: None,
    }
    docs_df = table(
        spark, "documents", [(1, text, None, None) for text in redacted_by_input] * 2
    )
    expected = [(1, text, None, None) for text in redacted_by_input.values()] * 2
    assert to_multiset(
        extract_original_rows(redact_secrets(docs_df, "*"))
    ) == to_multiset(expected)


def test_strong_detectors_match_reference_regexes(spark, tmp_path):
    keywords = "password|passwd|secret|token|api_?key"
    reference_rules = [
        (
            "assign",
            rf"""(?i)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    texts = [None, *generate_mixed_texts(200)]
    data_dir = write_corpus(
        tmp_path, documents=[(*row, None, None) for row in enumerate(texts)]
    )
    for row, text in zip(
        sorted(secret_spans(spark, data_dir).collect()), texts, strict=True
    ):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                reference_rules
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        expected_spans = [span[2] for span in spans]
        assert row[1:4] == tuple(
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_redacts_all_secrets_in_long_document(spark):
    lines = [f"é😀\r line {i}".ljust(0 if i % 700 else 600, ".") for i in range(20_000)]
    text = f" {ACCESS}\n".join(lines)
    (row,) = redact_secrets(documents(spark, [text]), "*").collect()
    assert row.text.split(" *\n") == lines

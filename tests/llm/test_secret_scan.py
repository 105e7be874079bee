"""Tests for the secret scanner. All credentials are fake and built from random characters."""

import random
import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from starshelf.llm.secret_scan import (
    NoveltyConfig,
    SecretScanner,
    find_secrets,
    redact_spans,
    find_common_identifiers,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

SCANNER = SecretScanner([], NoveltyConfig())
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "Token",
    "API_KEY",
    "apikey",
    "paſſwd",
    "toKen",
    "AKIA",
    "0F" * 8,
    "0f" * 6,
    "abc",
    *"=: \"'\n😀",
]


def generate_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def reference_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_secrets(text: str, scanner: SecretScanner = SCANNER) -> list[str]:
    return [
        text[span.start : span.end]
        for span in scanner.spans(text)
        if span.kind == "novel"
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_fixed_pattern_spans_match_reference(text):
    assert [
        span[:3] for span in SCANNER.spans(text) if span.kind != "novel"
    ] == reference_spans(text)


def test_random_keys_are_flagged_only_in_sensitive_contexts():
    context_templates = [
        "Authorization: Bearer {}",
        "the signing key is {} now",
        "db://admin:{}@host",
        "credentials('{}')",
    ]
    for seed in range(40):
        line = context_templates[seed % 4].format(generate_key(seed))
        assert find_novel_secrets(f"{generate_text(seed, seed * 10)}\n{line}\n") == [
            generate_key(seed)
        ]
        assert (
            find_novel_secrets(
                f"{generate_text(seed, seed * 10)} order number {generate_key(seed)}"
            )
            == []
        )
    assert find_novel_secrets(f"see ghp_{generate_key(1)} here") == [
        f"ghp_{generate_key(1)}"
    ]


def test_compressible_identifiers_and_placeholders_are_not_flagged():
    identifiers = [
        "get_user_password_hash",
        "DEFAULT_CONNECTION_TIMEOUT",
        "AuthenticationManagerFactory",
        "your-api-key-goes-here",
    ]
    assert not [
        value
        for value in (*identifiers, "x" * 40, "1234" * 10)
        if find_novel_secrets(f"signing_key = {value}")
    ]


def test_identifier_seen_in_context_or_dictionary_is_not_flagged():
    identifier = "ZyxtrumQuolbJanvik"
    line = f"signing_key = {identifier}"
    assert find_novel_secrets(line) == [identifier]
    assert (
        find_novel_secrets(
            f"class {identifier}Base:\n{' ' * 60}\n{line}".replace(
                f"{identifier}Base", "ZyxtrumQuolb(QuolbJanvik)"
            )
        )
        == []
    )
    assert find_novel_secrets(line, SecretScanner([identifier], NoveltyConfig())) == []


def test_repeated_and_multiline_keys_are_flagged():
    assert (
        find_novel_secrets(f"key {generate_key(1)} and again key {generate_key(1)}")
        == [generate_key(1)] * 2
    )
    lines = [generate_key(seed, 64) for seed in range(5)]
    assert (
        find_novel_secrets(
            "\n".join(
                ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
            )
        )
        == lines
    )


def test_common_identifiers_require_multiple_distinct_texts_and_exclude_keys(spark):
    rows = [
        (1, f"loadVault key {generate_key(1)} one"),
        (2, f"loadVault key {generate_key(1)} two"),
        *[(3, "token copiedName")] * 9,
    ]
    assert find_common_identifiers(make_documents_df(spark, rows)) == [
        "key",
        "loadVault",
    ]


def test_scans_and_redacts_full_text_of_every_row(spark):
    text_with_secrets = (
        f'😀 token = "{"0f" * 20}" and AKIA{"Q7" * 8}. Bearer {generate_key(3)}'
    )
    rows = [
        (1, text_with_secrets),
        (2, f"{generate_text(1, 30_000)} passwd:{generate_key(2, 8)}"),
        *edge_case_rows(),
    ]
    scanned_df = find_secrets(make_documents_df(spark, rows))
    redacted_rows = scanned_df.withColumn(
        "clean", redact_spans(scanned_df.text, scanned_df.spans, "#")
    ).collect()
    fixed_pattern_spans = [
        (row.doc_id, *(span[:3] for span in row.spans if span.kind != "novel"))
        for row in redacted_rows
    ]
    assert to_multiset(fixed_pattern_spans) == to_multiset(
        (doc_id, *reference_spans(text or "")) for doc_id, text in rows
    )
    assert (
        next(row.clean for row in redacted_rows if row.doc_id == 1)
        == '😀 token = "#" and #. Bearer #'
    )
    assert all(row.clean == row.text for row in redacted_rows if not row.spans)

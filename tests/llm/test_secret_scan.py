"""Secret scanning tests. All passwords, keys and tokens in this file are fake."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatsieve.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    mask_secrets,
    scan_text,
)
from tests.llm import plain
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents,
    preserves_conflicting_columns,
)
from tests.support.compare import collect_rows, collect_tuples


def lex_text(text: str) -> list[tuple[str, str, str]]:
    findings = (
        finding for finding in scan_text(text) if finding.kind not in PATTERN_KINDS
    )
    return [
        (finding.kind, finding.name, text[finding.start : finding.end])
        for finding in findings
    ]


@pytest.mark.parametrize(
    ("text", "name", "literal"),
    [
        ('dbPassword = "t0p \\"s3cret\\"!"', "dbPassword", 't0p \\"s3cret\\"!'),
        ("const AUTH_KEY: string = `q#9!zR@1x`;", "AUTH_KEY", "q#9!zR@1x"),
        ('{"user": "ada", "client_secret": "p@55-w0rd"}', "client_secret", "p@55-w0rd"),
        ("db:\n  pwd: h4nter!2 # mine", "pwd", "h4nter!2"),
        ("export SMTP_PASS=x7$kq!9w", "SMTP_PASS", "x7$kq!9w"),
        ("run --passphrase=ab12!xyz -v", "passphrase", "ab12!xyz"),
        ("$config['credentials'] = 'a1!b2@c3';", "credentials", "a1!b2@c3"),
        (":signing_key => 'm4de-up!'", "signing_key", "m4de-up!"),
        ('pwd := "m4de-up!"', "pwd", "m4de-up!"),
        ("<Password>m4de-up!</Password>", "Password", "m4de-up!"),
        ('private_key = """line 1\nline 2"""', "private_key", "line 1\nline 2"),
        ('link = "Server=db;Pwd=m4de-up!;Port=1"', "Pwd", "m4de-up!"),
    ],
)
def test_detects_literals_assigned_to_sensitive_names_across_syntaxes(
    text, name, literal
):
    assert lex_text(f"It's prose first.\n{text}") == [("literal", name, literal)]


@pytest.mark.parametrize(
    "uses",
    [
        "both = head + tail\npwd = both",
        "pwd = head+tail;",
        'pwd = f"{head}{tail}"',
        "pwd=${head}$tail",
        "$pwd = $head . $tail;",
        "pwd = %(head)s%(tail)s",
    ],
)
def test_resolves_constants_to_source_literals(uses):
    text = f'head = "old"\nhead = "x9!k"\ntail = "Q2#z"\nother = "n0t-it!!"\n{uses}'
    assert lex_text(text) == [("constant", "pwd", "x9!k"), ("constant", "pwd", "Q2#z")]


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "x9!kQ2#z"',
        'password_file = "/etc/x9kQ2z"',
        'public_key = "x9!kQ2#z"',
        'compass = "x9!kQ2#z"',
        'if pwd == "x9!kQ2#z": pass',
        "pwd = read_from_vault(42)",
        'pwd = os.environ["PWD"]',
        "pwd = entered_by_user",
        'pwd = "${NOT_SET_HERE}"',
        'pwd = "<your password>"',
        'pwd = "aaaaaaaaaaaa"',
        "The secret: nobody knows.",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert lex_text(text) == []


TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "pa\u017fswd",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "A1" * 4,
    "0f" * 6,
    "é😀",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_findings_match_reference(text):
    assert [
        finding[:3] for finding in scan_text(text) if finding.kind in PATTERN_KINDS
    ] == plain.find_secret_spans(text)


@pytest.mark.parametrize(
    "piece", ["a=", "a: ", 'a="', "a = a + a\n", "a", " ", "<a", "-", "a='''"]
)
def test_scan_avoids_quadratic_time_on_repetitive_text(piece):
    start_time = time.process_time()
    scan_text(f'a = "x9!k"\n{piece * 20_000}\npwd = a')
    assert time.process_time() - start_time < 10


def test_scans_and_masks_edge_case_rows(spark):
    filler = "😀 " * 500_000
    rows = [
        (1, None),
        (2, ""),
        *[(None, "token=abc123xyz")] * 2,
        (3, f"{filler}AKIA{'Z' * 16}."),
    ]
    docs = add_conflicting_columns(make_documents(spark, rows), "Secrets")
    scanned_rows = collect_rows(find_secrets(docs))
    spans = {
        row["doc_id"]: [tuple(finding.values())[:3] for finding in row["secrets"]]
        for row in scanned_rows
    }
    assert spans == {
        1: [],
        2: [],
        3: [("access", 1_000_000, 1_000_020)],
        None: [("assign", 0, 15), ("literal", 6, 15)],
    }
    assert len(scanned_rows) == len(rows) and preserves_conflicting_columns(
        scanned_rows
    )
    masked_texts = [text for (text,) in collect_tuples(mask_secrets(docs), "text")]
    assert masked_texts == [None, "", "*" * 15, "*" * 15, f"{filler}{'*' * 20}."]

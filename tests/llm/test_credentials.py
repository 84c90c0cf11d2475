"""Tests for secret detection with strong and linked matches. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import samples
from tests.support import collect_sorted
from trackloom.llm.credentials import find_secrets, redact_secrets, scan_secrets
from trackloom.llm.queries import secret_spans
from trackloom.sources.folder import get_table_path

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "madeUp/" + "Xy9+" * 8 + "z"
HEX = "0123456789abcdef"


def extract_findings(text, **options):
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secrets(text, **options)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 Token" : "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (
            f"x{ACCESS_KEY}x and {ACCESS_KEY[:17]} and {HEX[:15]}",
            [("access", ACCESS_KEY)],
        ),
        ("ſecret=abcdefghijklmnop toKen=abcdefghijklmnop", []),
        ("token=secret: ghijklmnopqrstuv", []),
        ("password=hunter2", []),
        ("user=ada host=db.example.org https://example.org", []),
        (SECRET_KEY, []),
        (
            f"{ACCESS_KEY} {SECRET_KEY}",
            [("access", ACCESS_KEY), ("secret_key", SECRET_KEY)],
        ),
        (
            "host: db.example.org:5432\nuser: ada\npassword: hunter2!",
            [
                ("endpoint", "db.example.org:5432"),
                ("user", "ada"),
                ("password", "hunter2!"),
            ],
        ),
        (
            "see postgres://ada:s3cr3t@db.example.org/shop",
            [
                ("user", "ada"),
                ("url_password", "s3cr3t"),
                ("endpoint", "db.example.org"),
            ],
        ),
        (
            "login=ada API_KEY=ghijklmnopqr",
            [("user", "ada"), ("assign", "ghijklmnopqr")],
        ),
        ("user=ada\n \npassword=hunter2", []),
        ("[one]\nuser=ada\n[two]\npassword=hunter2", []),
    ],
)
def test_weak_matches_require_complementary_match_in_scope(text, expected):
    assert extract_findings(text) == expected


@given(st.lists(st.sampled_from(["user=ada ", "pwd=hunter2 ", "\n\n", "filler ", " "])))
def test_linked_matches_agree_with_brute_force_self_join(fragments):
    text = "".join(fragments)
    matches = list(re.finditer("ada|hunter2", text))

    def are_linked(left, right):
        gap = text[min(left.end(), right.end()) : max(left.start(), right.start())]
        return left[0] != right[0] and len(gap) <= 13 and not re.search(r"\n *\n", gap)

    expected = [
        match.span()
        for match in matches
        if any(are_linked(match, other) for other in matches)
    ]
    assert [(span.start, span.end) for span in find_secrets(text, reach=13)] == expected


@pytest.mark.parametrize("length", [600, 100_000])
def test_links_matches_in_same_scope_regardless_of_distance(spark, length):
    # Fake credentials file for testing.
    section = "[default]\naws_access_key_id={}\naws_session_token={}\naws_secret_access_key={}\n"
    token = "z" * length
    other_section = "[other]\npassword=hunter2"
    text = section.format(ACCESS_KEY, token, SECRET_KEY) + other_section
    assert extract_findings(text) == [
        ("access", ACCESS_KEY),
        ("assign", token),
        ("password", SECRET_KEY),
    ]

    docs = samples.documents(spark, [(1, text, "web")])
    assert scan_secrets(docs).first().spans[-1].linked_to == text.index(ACCESS_KEY)
    assert (
        redact_secrets(docs).first().text
        == section.format(*["<REDACTED>"] * 3) + other_section
    )


@given(
    st.lists(
        st.sampled_from(["Token", "apikey", "AKIA", "A1B2C3D", "01234567", *'= "é'])
    )
)
def test_strong_spans_equal_regex_matches_meeting_min_length(fragments):
    text = "".join(fragments)
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    expected = {
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    }
    assert {
        s[:3] for s in find_secrets(text) if s.kind in ("assign", "access", "hex")
    } == expected


def test_scans_and_redacts_each_row(spark):
    long_text = samples.generate_text("long", 50_000)
    secret_rows = [(900, f"{long_text} é token={HEX} user=ada", "web")] * 2
    docs = samples.with_conflicting_columns(
        samples.documents(spark, samples.make_edge_case_rows() + secret_rows)
    )
    start = len(long_text) + len(" é token=")
    expected_spans = [
        ("assign", start, start + 16, start + 22),
        ("hex", start, start + 16, start + 22),
    ]
    expected_spans.append(("user", start + 22, start + 25, start))

    scanned_df = scan_secrets(docs)
    assert scanned_df.count() == docs.count()
    assert (
        collect_sorted(scanned_df.filter("size(spans) != 0"), "doc_id", "spans")
        == [(900, expected_spans)] * 2
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    changed_rows = collect_sorted(redacted_df.exceptAll(docs), "text")
    assert changed_rows == [(f"{long_text} é token=<REDACTED> user=<REDACTED>",)] * 2


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # Fake credentials for testing.
    text = f"😀 API_Key' : '{ACCESS_KEY}' token=short secret={HEX} user=ada"
    samples.documents(spark, [(1, text, "web")]).write.parquet(
        get_table_path(tmp_path, "documents")
    )
    strong_spans = "assign:2:34,access:14:34,assign:48:71,hex:55:71"
    all_spans = (
        "assign:2:34,access:14:34,password:42:47,assign:48:71,hex:55:71,user:77:80"
    )
    assert collect_sorted(secret_spans(spark, str(tmp_path))) == [
        (1, 2, 1, 1, hashlib.sha256(strong_spans.encode()).hexdigest(), all_spans)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = samples.documents(spark, [])
    assert scan_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []

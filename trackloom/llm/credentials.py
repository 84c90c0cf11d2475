"""Secret detection in text, with linking between the parts of a credential.

A credential has up to three parts: an *identifier*, a *secret* and an *endpoint*. *Strong* matches
have a distinctive format and are always reported. Others, such as a user name, a host or a short
password, look like ordinary text. These *weak* candidates are reported only when linked to a
counterpart: a secret needs an identifier or an endpoint, and those need a secret.

Linking is an interval join: both parts must be in the same scope (a paragraph or a section of a
configuration file), at any distance by default. Scopes never span documents, so each task joins
its own texts by binary search over sorted intervals, without a shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from trackloom.llm.corpus import sanitize_text

_IDENTIFIER = "identifier"
_SECRET = "secret"
_ENDPOINT = "endpoint"


class Span(NamedTuple):
    """A finding's code point range (end exclusive) and the start of its linked span, if any."""

    kind: str
    start: int
    end: int
    linked_to: int | None = None


class _Rule(NamedTuple):
    """A detection rule. Its value is the last matched group, ignored if below ``min_length``."""

    role: str
    pattern: str
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Matches that are always reported, regardless of context.
_STRONG_RULES = {
    "assign": _Rule(
        _SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": _Rule(_IDENTIFIER, r"(AKIA[A-Z0-9]+)", 18),
    "hex": _Rule(_SECRET, r"([0-9a-f][0-9a-f]{15,})"),
}

# Matches that are reported only when linked to a counterpart.
_WEAK_RULES = {
    "password": _Rule(
        _SECRET,
        rf"""(?i)(?:password|passwd|secret|token|(?:api|access|secret)_?key|\bpwd|\bpass){_ASSIGNMENT_PATTERN}"""
        r"""([^\s"',;]+)""",
        4,
    ),
    "url_password": _Rule(_SECRET, r"://[^\s:/@]*:([^\s/@]+)@"),
    "secret_key": _Rule(
        _SECRET, r"(?<![A-Za-z0-9/+])([A-Za-z0-9/+]{40})(?![A-Za-z0-9/+])"
    ),
    "user": _Rule(
        _IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|(?:client|key|user)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)"
        r"|://([^\s:/@]+):[^\s/@]+@",
    ),
    "endpoint": _Rule(
        _ENDPOINT,
        r"(?i)://(?:[^\s/@]*@)?([\w.-]*\w(?::\d+)?)"
        rf"|(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w+://)([\w.-]*\w(?::\d+)?)",
    ),
}

_RULES = _STRONG_RULES | _WEAK_RULES
_KINDS = list(_RULES)
_SCOPE_BOUNDARY_PATTERN = r"\n(?=[\x20\t\r]*(?:\n|\[[^\[\]\n]*\][\x20\t\r]*\n))"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "linked_to": pa.int64(),
        }
    )
)


def scan_secrets(
    docs: DataFrame, reach: int | None = None, *, whole_matches: bool = False
) -> DataFrame:
    """Add a ``spans`` column with the result of ``find_secrets`` for each ``text``.

    Null or empty texts have no spans, and long texts are scanned in full. Rows are scanned
    independently, so duplicate rows and nulls in other columns have no effect. An existing
    ``spans`` column is replaced. Empty input produces empty output.
    """
    spans = _apply_text_udf(
        lambda text: find_secrets(text, reach, whole_matches=whole_matches), _SPANS_TYPE
    )
    return docs.withColumn("spans", spans)


def redact_secrets(
    docs: DataFrame, placeholder: str = "<REDACTED>", reach: int | None = None
) -> DataFrame:
    """Replace each group of overlapping findings in ``text`` with a single ``placeholder``.

    No rows are dropped. Null texts, texts without findings and all other columns are unchanged.
    """
    redacted = _apply_text_udf(
        lambda text: _redact_spans(text, find_secrets(text, reach), placeholder),
        pa.string(),
    )
    return docs.withColumn("text", coalesce(redacted, "text"))


def is_strong(span: Column) -> Column:
    """Return whether a span comes from a strong rule, and so needs no link."""
    return span["kind"].isin(*_STRONG_RULES)


def find_secrets(
    text: str, reach: int | None = None, *, whole_matches: bool = False
) -> list[Span]:
    """Return all strong matches and linked weak matches, sorted by start and then rule order.

    Matches link anywhere within a scope, unless ``reach`` caps the gap in code points. By default a
    span covers only the value to redact. With ``whole_matches``, a strong span covers the full
    regex match, so an assignment starts at its keyword.
    """
    secret_kinds = [kind for kind in _RULES if _RULES[kind].role == _SECRET]
    secrets = _find_candidates(text, secret_kinds, whole_matches)
    eligible_rules = _RULES if secrets else _STRONG_RULES
    non_secret_kinds = [kind for kind in eligible_rules if _RULES[kind].role != _SECRET]
    non_secrets = _find_candidates(text, non_secret_kinds, whole_matches)
    if secrets and non_secrets:
        scope_bounds = [
            match.start() for match in re.finditer(_SCOPE_BOUNDARY_PATTERN, text)
        ]
        secrets = _link(secrets, non_secrets, scope_bounds, reach)
        non_secrets = _link(non_secrets, secrets, scope_bounds, reach)
    findings = [
        span
        for span in secrets + non_secrets
        if span.kind in _STRONG_RULES or span.linked_to is not None
    ]
    return sorted(findings, key=lambda span: (span.start, _KINDS.index(span.kind)))


def _find_candidates(
    text: str, kinds: Iterable[str], whole_matches: bool
) -> list[Span]:
    """Return candidates sorted by start, skipping weak ones that duplicate an earlier value span."""
    spans, seen = [], set()
    for kind in kinds:
        for match in re.finditer(_RULES[kind].pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            is_eligible = kind in _STRONG_RULES or (start, end) not in seen
            if end - start >= _RULES[kind].min_length and is_eligible:
                seen.add((start, end))
                use_whole_match = whole_matches and kind in _STRONG_RULES
                spans.append(
                    Span(kind, match.start() if use_whole_match else start, end)
                )
    return sorted(spans, key=lambda span: span.start)


def _link(
    spans: Sequence[Span],
    candidates: Sequence[Span],
    scope_bounds: Sequence[int],
    reach: int | None,
) -> list[Span]:
    """Link each span to the nearest candidate in the same scope and within ``reach``.

    Only two candidates need checking: the preceding one that ends last, and the next one to start.
    """
    starts = [candidate.start for candidate in candidates]
    max_end_spans = list(
        accumulate(candidates, lambda acc, x: max(acc, x, key=lambda s: s.end))
    )
    linked = []
    for span in spans:
        next_idx = bisect_right(starts, span.start)
        scope = bisect_right(scope_bounds, span.start)
        gaps = [
            (
                max(candidate.start - span.end, span.start - candidate.end),
                candidate.start,
            )
            for candidate in [
                *max_end_spans[max(next_idx - 1, 0) : next_idx],
                *candidates[next_idx : next_idx + 1],
            ]
            if bisect_right(scope_bounds, candidate.start) == scope
        ]
        gap, start = min(gaps, default=(0, None))
        linked.append(
            span._replace(linked_to=start) if reach is None or gap <= reach else span
        )
    return linked


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str | None:
    if not spans:
        return None
    segments = [text[: spans[0].start]]
    redacted_end = spans[0].end
    for span in spans:
        if span.start > redacted_end:
            segments.append(text[redacted_end : span.start])
        redacted_end = max(redacted_end, span.end)
    return placeholder.join([*segments, text[redacted_end:]])


def _apply_text_udf(func: Callable[[str], object], return_type: pa.DataType) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(text.as_py()) for text in texts), return_type, size=len(texts)
        )

    return scan(sanitize_text())

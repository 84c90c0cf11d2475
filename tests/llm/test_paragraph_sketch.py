"""Tests for sketch decoding (peeling) against the exact set difference of paragraphs."""

import re

import xxhash

from tests.llm import samples
from trackloom.llm.paragraph_sketch import WIDTH_BITS, compare_versions

VERSIONS_SCHEMA = "before STRING, after STRING"


def digests(text):
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    }


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def test_recovers_changed_paragraphs_for_any_diff_size(spark):
    pairs = [
        (old, new) for old in samples.EDGE_CASE_TEXTS for new in samples.EDGE_CASE_TEXTS
    ]
    pairs += [
        (make_paragraphs(100 * i, 100 * i + 60), make_paragraphs(101 * i, 102 * i + 60))
        for i in range(70)
    ]
    pairs += [("a\nb\na", " b\r\n\na")] * 2
    small_edit = (make_paragraphs(0, 20_000), make_paragraphs(1, 20_001))
    full_rewrite = (make_paragraphs(0, 5_000), "other")
    docs_df = samples.with_conflicting_columns(
        spark.createDataFrame([*pairs, small_edit, full_rewrite], VERSIONS_SCHEMA)
    )
    diff_df = compare_versions(docs_df, "before", "after")
    rows = diff_df.collect()

    assert len(rows) == len(pairs) + 2 and len(set(diff_df.columns)) == len(
        diff_df.columns
    )
    for row in rows:
        old, new = digests(row.before), digests(row.after)
        assert (row.difference.removed, row.difference.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.difference.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert re.fullmatch("[0-9a-f]{768}", row.old_fingerprint)
    widths = {(row.before, row.after): row.difference.width_bits for row in rows}
    assert widths[small_edit] == WIDTH_BITS and widths[full_rewrite] in (11, 12)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf_or_shuffle(spark):
    diff_df = compare_versions(
        spark.range(0).selectExpr("string(id) a", "string(-id) b"), "a", "b"
    )
    assert diff_df.collect() == []
    assert not re.search(
        "Python|Arrow|Exchange", diff_df._jdf.queryExecution().executedPlan().toString()
    )

"""Document fingerprints that identify which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher 2011) of the 64-bit
digests of a text's distinct paragraphs. Each digest hashes to one cell in each of three tables, and
a cell stores a count and the XOR of its digests and of their checksums. Subtracting two sketches
cancels their shared digests (Eppstein et al. 2011). A digest can be recovered from a *pure* cell,
which contains no others, and removing it from its other cells may make them pure too. If this
*peeling* stalls, both sketches are rebuilt at twice the width.

All operations are row-level Spark SQL expressions, so they need no shuffle or Python worker.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_get,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from trackloom.llm.corpus import sanitize_text

# Each fingerprint table has 2 ** WIDTH_BITS cells, enough to decode about a dozen differences.
WIDTH_BITS = 3

_NUM_TABLES = 3
_MAX_PEELING_PASSES = 24

# At this width, a table has more cells than a maximum-length Spark string has paragraphs.
_MAX_WIDTH_BITS = 29


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 digests of the trimmed, non-blank lines of a non-null text."""
    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def sketch(digests: Column, width_bits: Column | int = WIDTH_BITS) -> Column:
    """Build the cells of all three tables, each with a ``count``, ``digest`` and ``checksum``."""
    return _build_cells(transform(digests, _make_entry), lit(width_bits))


def sketch_to_hex(cells: Column) -> Column:
    """Serialize a sketch as 32 lowercase hexadecimal digits per cell."""

    def to_padded_hex(value: Column, width: int) -> Column:
        return lpad(F.hex(value), width, "0")

    def cell_to_hex(cell: Column) -> Column:
        checksum = cell["checksum"].bitwiseAND(0xFFFFFFFF)
        return concat(
            to_padded_hex(cell["count"], 8),
            to_padded_hex(cell["digest"], 16),
            to_padded_hex(checksum, 8),
        )

    return lower(array_join(transform(cells, cell_to_hex), ""))


def build_paragraph_summary(text: Column) -> Column:
    """Build a struct of a non-null text's ``sketch`` and its ``digests`` for decoding retries."""
    return _let(
        paragraph_digests(text),
        lambda digests: struct(
            digests.alias("digests"), sketch(digests).alias("sketch")
        ),
    )


def difference(old: Column, new: Column) -> Column:
    """Return the digests ``removed`` and ``added`` between two ``build_paragraph_summary`` values.

    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    ``width_bits`` is the width at which the sketches were successfully decoded.
    """
    return _let(struct(old.alias("old"), new.alias("new")), _decode_difference)


def compare_versions(docs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add ``old_fingerprint``, ``new_fingerprint`` and the ``difference`` of two text columns.

    Null and blank texts have no paragraphs, and duplicate paragraphs count once. Long texts are
    decoded in full. Rows are compared independently, so duplicates and nulls in other columns have
    no effect. Existing output columns are replaced. Empty input produces empty output.
    """
    output_cols = ("old_fingerprint", "new_fingerprint", "difference")
    summaries = docs.select(
        struct("*").dropFields(*output_cols).alias("row"),
        build_paragraph_summary(sanitize_text(old_col)).alias("old"),
        build_paragraph_summary(sanitize_text(new_col)).alias("new"),
    )
    output_exprs = (
        sketch_to_hex(col("old.sketch")),
        sketch_to_hex(col("new.sketch")),
        difference(col("old"), col("new")),
    )
    return summaries.select(
        "row.*",
        *(
            expr.alias(name)
            for expr, name in zip(output_exprs, output_cols, strict=True)
        )
    )


def _decode_difference(pair: Column) -> Column:
    old, new = pair["old"], pair["new"]

    def try_decode(acc: Column, bits: Column) -> Column:
        def get_sketch(summary: Column) -> Column:
            return when(bits == WIDTH_BITS, summary["sketch"]).otherwise(
                sketch(summary["digests"], bits)
            )

        peeled = _peel(_subtract_sketches(get_sketch(old), get_sketch(new)), bits)
        return when(acc["decoded"], acc).otherwise(peeled)

    def build_difference(result: Column) -> Column:
        def select_digests(count: int) -> Column:
            return F.filter(result["found"], lambda entry: entry["count"] == count)[
                "digest"
            ]

        intersection_size = size(old["digests"]) - size(select_digests(1))
        union_size = size(old["digests"]) + size(select_digests(-1))
        return struct(
            sort_array(select_digests(1)).alias("removed"),
            sort_array(select_digests(-1)).alias("added"),
            coalesce(try_divide(intersection_size, union_size), lit(1.0)).alias(
                "likeness"
            ),
            result["bits"].alias("width_bits"),
        )

    initial_result = _make_decode_result(lit(False), _empty_entries(), lit(WIDTH_BITS))
    return aggregate(
        _range(WIDTH_BITS, _MAX_WIDTH_BITS + 1),
        initial_result,
        try_decode,
        build_difference,
    )


def _peel(cells: Column, bits: Column) -> Column:
    """Decode a sketch by peeling its pure cells until none remain or the pass limit is reached."""

    def make_state(
        remaining_cells: Column, recovered: Column, is_stalled: bool
    ) -> Column:
        return struct(
            remaining_cells.alias("cells"),
            recovered.alias("found"),
            lit(is_stalled).alias("stuck"),
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == F.hash(cell["digest"])
        )

    def peel_once(state: Column, _: Column) -> Column:
        def remove_entries(entries: Column) -> Column:
            remaining_cells = _subtract_sketches(
                state["cells"], _build_cells(entries, bits)
            )
            next_state = make_state(
                remaining_cells, concat(state["found"], entries), False
            )
            return when(size(entries) > 0, next_state).otherwise(
                make_state(state["cells"], state["found"], True)
            )

        pure_entries = transform(
            array(lit(1), lit(-1)),
            lambda count: transform(
                array_distinct(
                    F.filter(
                        state["cells"], lambda c: (c["count"] == count) & is_pure(c)
                    )["digest"]
                ),
                lambda digest: _make_cell(count, digest, F.hash(digest)),
            ),
        )
        return when(state["stuck"], state).otherwise(
            _let(flatten(pure_entries), remove_entries)
        )

    def finalize(state: Column) -> Column:
        is_decoded = forall(state["cells"], lambda cell: cell == _empty_cell())
        return _make_decode_result(is_decoded, state["found"], bits)

    initial_state = make_state(cells, _empty_entries(), False)
    return aggregate(_range(0, _MAX_PEELING_PASSES), initial_state, peel_once, finalize)


def _build_cells(entries: Column, bits: Column) -> Column:
    """Bucket entries into cells one hash bit at a time, in O(n log n) rather than O(n^2)."""

    def build_table(table_idx: Column) -> Column:
        hashed_entries = transform(
            entries,
            lambda entry: struct(
                xxhash64(table_idx, entry["digest"]).alias("slot"), entry.alias("entry")
            ),
        )
        groups = aggregate(_range(0, bits), array(hashed_entries), _split_by_bit)
        return transform(
            groups, lambda group: aggregate(group["entry"], _empty_cell(), _add_cells)
        )

    return flatten(transform(_range(0, _NUM_TABLES), build_table))


def _split_by_bit(groups: Column, bit: Column) -> Column:
    def filter_by_bit(group: Column, value: int) -> Column:
        return F.filter(
            group, lambda hashed_entry: bit_get(hashed_entry["slot"], bit) == value
        )

    return concat(
        transform(groups, lambda group: filter_by_bit(group, 0)),
        transform(groups, lambda group: filter_by_bit(group, 1)),
    )


def _subtract_sketches(cells: Column, other_cells: Column) -> Column:
    return zip_with(
        cells,
        other_cells,
        lambda cell, other: _combine_cells(cell, other, -other["count"]),
    )


def _add_cells(cell: Column, other: Column) -> Column:
    return _combine_cells(cell, other, other["count"])


def _combine_cells(cell: Column, other: Column, count_delta: Column) -> Column:
    digest, checksum = (
        cell[field].bitwiseXOR(other[field]) for field in ("digest", "checksum")
    )
    return _make_cell(cell["count"] + count_delta, digest, checksum)


def _make_entry(digest: Column) -> Column:
    return _make_cell(lit(1), digest, F.hash(digest))


def _empty_cell() -> Column:
    return _make_cell(lit(0), lit(0).cast("long"), lit(0))


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("checksum")
    )


def _empty_entries() -> Column:
    return array().cast("array<struct<count: int, digest: bigint, checksum: int>>")


def _make_decode_result(is_decoded: Column, recovered: Column, bits: Column) -> Column:
    return struct(
        is_decoded.alias("decoded"), recovered.alias("found"), bits.alias("bits")
    )


def _range(start: int, stop: Column | int) -> Column:
    return sequence(lit(start), lit(stop) - 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]

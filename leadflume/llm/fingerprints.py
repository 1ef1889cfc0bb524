"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (Eppstein et al., 2011).

Each distinct paragraph's digest is inserted into one cell in each of three equal subtables. A cell holds a count, the
XOR of its digests and the XOR of their checksums. Subtracting two tables cancels any number of shared paragraphs. A
pure cell (one with a single digest) is recognised by its checksum, and removing that digest from its other cells
exposes more pure cells. If this peeling stalls, the tables were too small for the difference.

Everything is implemented with built-in column expressions, so no Python UDF or shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.llm.expressions import let, repeat_until

NUM_SUBTABLES = 3
DEFAULT_WIDTH = 8
GROWTH_FACTOR = 4
# Peeling needs 1.23 cells per differing paragraph. The rest is headroom in case the difference is underestimated.
CELLS_PER_DIFFERENCE = 2.2
# The last attempt has more cells than the maximum number of paragraphs in a Spark string.
MAX_ATTEMPTS = 16

# Number of hex digits for each cell field in a serialized fingerprint.
CELL_DIGITS = {"count": 8, "digest": 16, "checksum": 16}
CELLS_SCHEMA = "array<struct<count: long, digest: long, checksum: long>>"


def hash_paragraphs(text: Column, separator: str = "\n") -> Column:
    """Split `text` on the `separator` regex and return the distinct `xxhash64` digests of its paragraphs.

    Paragraphs are trimmed of ASCII whitespace, and blank ones are dropped. Null text yields an empty array.
    """
    parts = F.split(F.coalesce(text.cast("string"), F.lit("")), separator)
    paragraphs = F.array_remove(
        F.transform(parts, lambda part: F.btrim(part, F.lit(" \t\n\v\f\r"))), ""
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(
    text: Column, width: int = DEFAULT_WIDTH, separator: str = "\n"
) -> Column:
    """Return a hex-encoded sketch of 3 * `width` cells. Texts with the same set of paragraphs get the same sketch."""
    return _cells_to_hex(_build_sketch(hash_paragraphs(text, separator), F.lit(width)))


def compare_fingerprints(pairs_df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Diff the stored fingerprints in `old_col` and `new_col` without the original texts.

    Adds `removed`, `added`, `likeness` and `n_cells`, as in `compare_versions`. These are null if a fingerprint is null
    or truncated, if the widths differ, or if too many paragraphs differ (about twice the width).
    """
    length = F.length(old_col)
    is_comparable = (
        (length == F.length(new_col))
        & (length > 0)
        & (length % (NUM_SUBTABLES * sum(CELL_DIGITS.values())) == 0)
    )
    tables = F.when(
        is_comparable, F.transform(F.array(old_col, new_col), _cells_from_hex)
    )
    peeled_df = _with_initial_peel_state(
        pairs_df.select(F.struct("*").alias("row"), tables.alias("tables"))
    )
    return _unpack_result(peeled_df, F.when(F.col("state.complete"), _build_changes()))


def compare_versions(
    pairs_df: DataFrame,
    old_col: str,
    new_col: str,
    width: int = DEFAULT_WIDTH,
    separator: str = "\n",
) -> DataFrame:
    """Fingerprint the full texts in `old_col` and `new_col`, and add their paragraph-level diff.

    `removed` and `added` are the sorted digests of the paragraphs found in only one version, and `likeness` is the
    Jaccard similarity of the two paragraph sets. They are decoded from the difference of `old_fingerprint` and
    `new_fingerprint`. If decoding fails, it is retried with sketches at least four times as large until it succeeds;
    `n_cells` is the final size.

    Null, empty and blank texts have no paragraphs, and two such texts have similarity 1. Duplicate paragraphs count
    once. Long texts are not truncated, and table size grows only with the number of differing paragraphs. Duplicate
    rows get identical results, existing output columns are overwritten, and empty input produces empty output.
    """

    def build_sketches(sketch_width: Column) -> Column:
        return F.transform(
            "digests", lambda digests: _build_sketch(digests, sketch_width)
        )

    def retry(stalled_state: Column) -> Column:
        larger_sketches = let(_next_width(stalled_state), build_sketches)
        return _peel(let(larger_sketches, lambda pair: _subtract(pair[0], pair[1])))

    version_digests = F.array(
        *(hash_paragraphs(F.col(name), separator) for name in (old_col, new_col))
    )
    sketches_df = pairs_df.select(
        F.struct("*").alias("row"), version_digests.alias("digests")
    ).withColumn("tables", build_sketches(F.lit(width)))
    final_state = repeat_until(
        F.col("state"), retry, lambda state: state["complete"], F.lit(MAX_ATTEMPTS)
    )
    fingerprint_cols = (
        _cells_to_hex(F.col("tables")[index]).alias(f"{name}_fingerprint")
        for index, name in enumerate(("old", "new"))
    )
    return _unpack_result(
        _with_initial_peel_state(sketches_df).withColumn("state", final_state),
        _build_changes(*fingerprint_cols),
    )


def _with_initial_peel_state(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "state", _peel(_subtract(F.col("tables")[0], F.col("tables")[1]))
    )


def _unpack_result(df: DataFrame, changes: Column) -> DataFrame:
    """Select the input columns (nested in the `row` struct to avoid name collisions) and the fields of `changes`."""
    nested_df = df.select("row", changes.alias("changes"))
    input_cols, result_cols = (field.dataType.names for field in nested_df.schema)
    return nested_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in input_cols
            if name.lower() not in result_cols
        ),
        "changes.*",
    )


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("checksum")
    )


def _combine(left: Column, right: Column, count: Column) -> Column:
    return _make_cell(
        count, *(left[name].bitwiseXOR(right[name]) for name in ("digest", "checksum"))
    )


def _subtract(left_cells: Column, right_cells: Column) -> Column:
    return F.zip_with(
        left_cells,
        right_cells,
        lambda left, right: _combine(left, right, left["count"] - right["count"]),
    )


def _width(cells: Column) -> Column:
    return (F.size(cells) / NUM_SUBTABLES).cast("int")


def _next_width(stalled_state: Column) -> Column:
    """Choose a larger width based on the number of differences estimated from a stalled table.

    Each difference changes one count per subtable by 1. The number of differences is therefore at least the sum of a
    subtable's counts, and approximately the sum of their squared deviations from the mean.
    """
    counts = stalled_state["cells"]["count"]
    width = _width(stalled_state["cells"])
    net_count = (
        F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count) / NUM_SUBTABLES
    )
    sum_squares = (
        F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count * count)
        / NUM_SUBTABLES
    )
    estimated_diffs = F.size(stalled_state["found"]) + F.greatest(
        F.abs(net_count), sum_squares - net_count * net_count / width
    )
    return F.greatest(
        width * GROWTH_FACTOR,
        F.ceil(estimated_diffs * CELLS_PER_DIFFERENCE / NUM_SUBTABLES).cast("int"),
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    entries = F.transform(
        digests,
        lambda digest: _make_cell(F.lit(1).cast("long"), digest, F.xxhash64(digest)),
    )
    return let(entries, lambda bound_entries: _build_table(bound_entries, width))


def _build_table(entries: Column, width: Column) -> Column:
    """Build a table from `entries`, each of which is a cell with a single digest.

    An expression cannot update an array in place, and filtering the entries for every cell would take quadratic time.
    Instead, (cell, entry) indices are packed into longs and sorted, with a (cell, 0) marker before each cell's entries.
    """

    def pack_key(cell_index: Column, entry_id: Column | int) -> Column:
        return F.shiftleft(cell_index.cast("long"), 32) + entry_id

    def build_subtable_keys(subtable: int) -> Column:
        def build_entry_key(entry: Column, index: Column) -> Column:
            return pack_key(
                subtable * width
                + F.pmod(F.xxhash64(entry["digest"], F.lit(subtable)), width),
                index + 1,
            )

        return F.transform(entries, build_entry_key)

    def build_cells(entry_ids: Column) -> Column:
        def add_entry(cell: Column, position: Column) -> Column:
            entry = entries[entry_ids[position] - 1]
            return _combine(cell, entry, cell["count"] + entry["count"])

        def aggregate_cell(marker: Column, next_marker: Column) -> Column:
            empty_cell = _make_cell(*[F.lit(0).cast("long")] * 3)
            filled_cell = F.aggregate(
                F.sequence(marker + 1, next_marker - 1), empty_cell, add_entry
            )
            return F.when(next_marker > marker + 1, filled_cell).otherwise(empty_cell)

        marker_offsets = F.filter(
            F.sequence(F.lit(0), F.size(entry_ids) - 1),
            lambda position: entry_ids[position] == 0,
        )
        return let(
            marker_offsets,
            lambda offsets: F.zip_with(
                F.slice(offsets, 1, n_cells),
                F.slice(offsets, 2, n_cells),
                aggregate_cell,
            ),
        )

    n_cells = NUM_SUBTABLES * width
    markers = F.transform(
        F.sequence(F.lit(0), n_cells), lambda cell_index: pack_key(cell_index, 0)
    )
    sorted_keys = F.sort_array(
        F.concat(markers, *map(build_subtable_keys, range(NUM_SUBTABLES)))
    )
    return let(
        F.transform(sorted_keys, lambda key: key.bitwiseAND(2**31 - 1).cast("int")),
        build_cells,
    )


def _peel(difference: Column) -> Column:
    """Decode a difference table by repeatedly removing the digests of pure cells until none remain.

    The state holds the remaining `cells`, the entries `found` and, once peeling stops, whether decoding is `complete`.
    Each step that finds an entry permanently empties a cell, so one step per cell is enough.
    """

    def make_state(cells: Column, decoded: Column, complete: Column) -> Column:
        return F.struct(
            cells.alias("cells"),
            decoded.alias("found"),
            complete.cast("boolean").alias("complete"),
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == F.xxhash64(cell["digest"])
        )

    def is_empty(cell: Column) -> Column:
        return (cell["count"] == 0) & (cell["digest"] == 0) & (cell["checksum"] == 0)

    def peel_once(state: Column) -> Column:
        cells, decoded = state["cells"], state["found"]

        def remove_entries(entries: Column) -> Column:
            remaining = _subtract(
                cells, let(_width(cells), lambda width: _build_table(entries, width))
            )
            final_state = make_state(cells, decoded, F.forall(cells, is_empty))
            return F.when(F.size(entries) == 0, final_state).otherwise(
                make_state(remaining, F.concat(decoded, entries), F.lit(None))
            )

        return let(_deduplicate_entries(F.filter(cells, is_pure)), remove_entries)

    def peel_all(cells: Column) -> Column:
        initial_state = make_state(cells, F.array().cast(CELLS_SCHEMA), F.lit(None))
        return repeat_until(
            initial_state,
            peel_once,
            lambda state: state["complete"].isNotNull(),
            F.size(cells) + 1,
        )

    return let(difference, peel_all)


def _deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by sorting, because `array_distinct` would compare structs pairwise."""

    def drop_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["digest"].eqNullSafe(
                F.get(sorted_entries, index - 1)["digest"]
            ),
        )

    return let(F.sort_array(entries), drop_adjacent_duplicates)


def _build_changes(*extra_cols: Column) -> Column:
    def get_digests(sign: int) -> Column:
        return F.sort_array(
            F.filter("state.found", lambda entry: entry["count"] == sign)["digest"]
        )

    removed, added = get_digests(1), get_digests(-1)
    n_old = (
        F.aggregate(
            F.col("tables")[0], F.lit(0.0), lambda acc, cell: acc + cell["count"]
        )
        / NUM_SUBTABLES
    )
    similarity = F.coalesce(
        F.try_divide(n_old - F.size(removed), n_old + F.size(added)), F.lit(1.0)
    )
    n_cells = F.size("state.cells").alias("n_cells")
    return F.struct(
        *extra_cols,
        removed.alias("removed"),
        added.alias("added"),
        similarity.alias("likeness"),
        n_cells,
    )


def _cells_to_hex(cells: Column) -> Column:
    def encode_cell(cell: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.hex(cell[name]), length, "0")
                for name, length in CELL_DIGITS.items()
            )
        )

    return F.lower(F.array_join(F.transform(cells, encode_cell), ""))


def _cells_from_hex(text: Column) -> Column:
    def parse_cell(hex_digits: Column) -> Column:
        fields, start = [], 1
        for length in CELL_DIGITS.values():
            fields.append(
                F.conv(F.substring(hex_digits, start, length), 16, -10).cast("long")
            )
            start += length
        return _make_cell(*fields)

    return F.transform(
        F.regexp_extract_all(text, F.lit(f".{{{sum(CELL_DIGITS.values())}}}"), 0),
        parse_cell,
    )

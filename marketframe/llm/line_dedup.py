"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Only built-in Spark functions are used. Exact duplicates are removed in a partial aggregate. The
distinct lines are then matched with a deletion-neighbourhood join (Bocek et al., 2007): a *variant*
of a line is the text on both sides of a gap, where the gap is one deleted character or none, and
its hash is the join key. Since a variant encodes the position of its gap, all lines that share it
are within one edit of each other. Each line is therefore verified only against the earliest in its
group, which avoids all-pairs comparisons.

A line of n characters has 2n + 1 variants, nearly all of them unmatched. They are therefore built
from coarse to fine: a gap starts out wide and is narrowed only while another line still has the
same text around it. This pruning never drops a variant that would have matched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    posexplode_outer,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from marketframe.llm.columns import document_key, with_document_key, let, sanitize_text
from marketframe.llm.staging import SaveFn, scratch_tables, stage

# Characters trimmed from both ends of a line before comparison.
TRIM_CHARS = " \t\x0b\x0c\r"

# Marks the gaps of all edits but the last. It cannot occur within a line.
GAP_PLACEHOLDER = "\n"

# Number of geometric steps that narrow a gap from the whole line to one character.
NARROWING_STEPS = 3

# Line lengths are rounded down to a multiple of this, so similar lengths use the same half size.
LENGTH_STEP = 8


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Drop every line that is within ``max_edits`` character edits of an earlier one.

    Lines are split on ``\\n`` and compared without surrounding whitespace. They are ordered by
    ``doc_id``, then line number; an earlier line counts as a match even if it is also dropped.
    Blank lines are kept. Every edit beyond the first multiplies the work by twice the line length.

    Returns every row with its remaining ``text``, plus ``lines_kept`` and ``lines_removed``, which
    exclude blank lines and overwrite columns of the same name. Other columns are preserved.
    Null and empty texts are unchanged, line length is unlimited, and empty input returns no rows.
    Null ids sort last, and equal ids are ordered by a hash of the text. Rows with the same id and
    text are treated as one document and get the same result.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    doc_lines = docs.select(
        document_key().alias("document"), _split_lines("text").alias("lines")
    )
    with scratch_tables(docs.sparkSession) as save:
        first_occurrences = save(_get_first_occurrences(doc_lines))
        positions = first_occurrences.select("place")
        if max_edits:
            candidates = (
                _find_candidates_by_half_key(first_occurrences, save)
                if max_edits == 1
                else positions
            )
            lines = save(_get_lines_at_positions(candidates, doc_lines))
            positions = positions.join(
                _find_near_duplicates(lines, max_edits, save), "place", "left_anti"
            )
        line_numbers = stage(_group_positions_by_document(positions))
    return _rebuild_documents(docs, line_numbers)


def _split_lines(text: str) -> Column:
    return split(sanitize_text(text), "\n")


def _position_and_line(line: Column | str) -> tuple[Column, Column]:
    position = struct("document", "number").alias("place")
    return position, btrim(line, lit(TRIM_CHARS)).alias("line")


def _group_positions_by_document(positions: DataFrame) -> DataFrame:
    line_numbers = collect_set("number").alias("numbers")
    return positions.select("place.*").groupBy("document").agg(line_numbers)


def _get_first_occurrences(doc_lines: DataFrame) -> DataFrame:
    """Deduplicate lines by 128-bit hash, returning each one's earliest ``place`` and ``halves``."""
    numbered = doc_lines.select(
        "document", posexplode_outer("lines").alias("number", "line")
    )
    lines = numbered.filter(col("line").rlike(r"\S")).select(
        *_position_and_line("line")
    )
    hashed = lines.withColumn("length", F.length("line")).select(
        "place",
        xxhash64("line").alias("low"),
        xxhash64("length", "line").alias("high"),
        _half_line_keys(col("line"), col("length")).alias("halves"),
    )
    aggregations = F.min("place").alias("place"), any_value("halves").alias("halves")
    return hashed.groupBy("low", "high").agg(*aggregations).select("place", "halves")


def _half_line_keys(line: Column, length: Column) -> Column:
    """Build blocking keys. Lines within one edit share a key because one half is unchanged."""
    keys = []
    for base_length in (length - 1, length):
        half_length = ((base_length - base_length % LENGTH_STEP) / 2).cast("int")
        keys.append(xxhash64(lit("left"), left(line, half_length)))
        keys.append(xxhash64(lit("right"), right(line, half_length)))
    return array_distinct(array(*keys))


def _find_candidates_by_half_key(
    first_occurrences: DataFrame, save: SaveFn
) -> DataFrame:
    return _filter_repeated_keys(
        first_occurrences.select("place", explode("halves").alias("key")), save
    )


def _filter_repeated_keys(df: DataFrame, save: SaveFn) -> DataFrame:
    """Keep rows with a duplicate ``key``. Both join sides are tables, so Spark can handle skew."""
    duplicate_keys = save(
        df.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    return df.join(duplicate_keys, "key", "left_semi")


def _get_lines_at_positions(positions: DataFrame, doc_lines: DataFrame) -> DataFrame:
    matched_docs = doc_lines.join(_group_positions_by_document(positions), "document")
    numbered = matched_docs.select(
        "document", "lines", explode("numbers").alias("number")
    )
    return numbered.select(*_position_and_line(get("lines", "number"))).distinct()


def _find_near_duplicates(lines: DataFrame, max_edits: int, save: SaveFn) -> DataFrame:
    """Return the positions of distinct lines that are within ``max_edits`` of an earlier line."""
    variants = _build_initial_variants(lines, max_edits)
    for steps_left in range(NARROWING_STEPS, 1, -1):
        variants = _filter_repeated_keys(save(_narrow_gaps(variants, steps_left)), save)
    variants = save(_narrow_gaps(variants, 1).select("place", "key"))

    groups = variants.groupBy("key").agg(
        F.min("place").alias("earlier"), count("*").alias("n")
    )
    earliest = save(groups.filter(col("n") > 1).drop("n"))
    joined = variants.join(earliest, "key").filter(col("earlier") < col("place"))
    candidates = joined.select("place", "earlier").distinct()
    pairs = candidates.join(lines, "place").join(
        lines.toDF("earlier", "earlier_line"), "earlier"
    )
    return pairs.filter(
        _within_edit_distance(col("line"), col("earlier_line"), max_edits)
    ).select("place")


def _build_initial_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Build variants with a whole-line ``gap``. ``short`` is 1 to match lines a character longer."""
    variants = lines.select("place", col("line").alias("gap"))
    for _ in range(max_edits - 1):
        # Even positions insert between characters; odd positions replace a character.
        edit_positions = explode(sequence(lit(2), 2 * F.length("gap") + 2)).alias(
            "spot"
        )
        masked = overlay(
            "gap", lit(GAP_PLACEHOLDER), shiftright("spot", 1), col("spot") % 2
        )
        variants = (
            variants.select("*", edit_positions)
            .select("place", masked.alias("gap"))
            .distinct()
        )
    variants = variants.withColumn("short", explode(lit([0, 1])))
    width = F.length("gap") + col("short")
    return variants.withColumns({"width": width, "key": xxhash64(width)})


def _narrow_gaps(variants: DataFrame, steps_left: int) -> DataFrame:
    """Emit one variant per segment of each gap, hashing the rest of the gap into the join key."""
    size = ceil(F.pow("width", 1 - 1 / steps_left)).cast("int")
    starts = explode(sequence(lit(0), col("width") - 1, col("size")))
    segments = variants.withColumn("size", size).withColumn("at", starts)
    offset = col("at")
    width = least("size", col("width") - offset)
    num_deleted = width - col("short")
    key = xxhash64(
        "key", offset, left("gap", offset), substr("gap", offset + num_deleted + 1)
    )
    gap = substr("gap", offset + 1, num_deleted)
    return segments.select(
        "place", "short", key.alias("key"), gap.alias("gap"), width.alias("width")
    )


def _within_edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Check whether the edit distance is at most ``max_edits``.

    Spark's ``levenshtein`` takes quadratic time, so the common prefix and suffix are stripped
    first. They have no effect on the distance.
    """
    min_length = least(F.length(first), F.length(second))
    strides = lit([2**power for power in range(30, -1, -1)])

    def common_affix_length(affix_fn, limit: Column) -> Column:
        def extend_match(acc: Column, stride: Column) -> Column:
            length = acc + stride
            is_match = (length <= limit) & (
                affix_fn(first, length) == affix_fn(second, length)
            )
            return when(is_match, length).otherwise(acc)

        return aggregate(strides, lit(0), extend_match)

    def trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = (
            substr(line, prefix_len + 1, F.length(line) - prefix_len - suffix_len)
            for line in (first, second)
        )
        return levenshtein(*trimmed, max_edits)

    def distance_after_prefix(prefix_len: Column) -> Column:
        return let(
            common_affix_length(right, min_length - prefix_len),
            lambda n: trimmed_distance(prefix_len, n),
        )

    return let(common_affix_length(left, min_length), distance_after_prefix) >= 0


def _rebuild_documents(docs: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the lines listed in ``line_numbers``."""
    kept_indices = coalesce("numbers", array())

    def rebuild_text(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(~line.rlike(r"\S"), i))
        )
        return let(
            sort_array(concat(kept_indices, blank_indices)),
            lambda indices: select_lines(lines, indices),
        )

    def select_lines(lines: Column, indices: Column) -> Column:
        text = array_join(transform(indices, lambda i: lines[i]), "\n")
        return struct(
            text.alias("text"), (F.size(lines) - F.size(indices)).alias("removed")
        )

    rows = with_document_key(docs).join(line_numbers, "document", "left")
    rows = rows.withColumn("new", let(_split_lines("row.text"), rebuild_text))
    updated_row = (
        col("row")
        .withField("text", when(col("row.text").isNotNull(), col("new.text")))
        .withField("lines_kept", F.size(kept_indices))
        .withField("lines_removed", col("new.removed"))
    )
    return rows.select(updated_row.alias("row")).select("row.*")

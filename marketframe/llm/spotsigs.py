"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose but rare in boilerplate such as menus and adverts. A spot signature
is an anchor stop word plus the chain of content words that follows it, so a page's signature set
represents its main content. Only built-in Spark functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from marketframe.functions.numeric import as_column
from marketframe.llm.columns import document_key, let, sanitize_text
from marketframe.llm.components import connected_components, label_documents
from marketframe.llm.staging import SaveFn, scratch_tables, stage

THRESHOLD = 0.8

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had do does did can will
    der die das den dem des ein eine einen ist sind war hat wird
    le la les un une du est sont été ont
    el los las una del es son fue está
"""
# Other stop words in those languages, treated as neither anchors nor content words.
OTHER_COMMON_WORDS = """
    of and to in that it for on with as at by from or this but not he she they we you i
    und zu von mit sich auf für im nicht als auch aus bei nach oder
    de et en à que qui dans pour pas par sur au avec ce il ne se
    y con por para al su lo no como más
"""

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor taking ``chain`` content words after an anchor, ``distance`` apart."""

    chain: int = 2
    distance: int = 1
    anchors: str = ANCHORS
    other_common_words: str = OTHER_COMMON_WORDS

    def fingerprint(self, text: Column | str) -> Column:
        """Return the distinct signatures of the full text as a sorted array of 64-bit hashes.

        Case and punctuation are ignored, and chains are truncated at the end of the text. If no
        anchor has a chain, every word is used as an anchor. A text without words is hashed to a
        single signature; a null or empty text has none. Runs per row, without a shuffle.
        """

        def extract_signatures(value: Column) -> Column:
            fallback = array_compact(array(when(value != "", xxhash64(value))))
            tokens = regexp_extract_all(lower(value), lit(WORD_PATTERN), 0)
            signatures = let(
                tokens, lambda words: when(size(words) > 0, self._of_words(words))
            )
            return coalesce(signatures, fallback)

        return sort_array(array_distinct(let(sanitize_text(text), extract_signatures)))

    def _of_words(self, words: Column) -> Column:
        anchors = self.anchors.split()
        stop_words = anchors + self.other_common_words.split()
        positions = sequence(lit(0), size(words) - 1)

        def build_anchor_signatures(content: Column) -> Column:
            def signature_at(pos: Column, stop_word_idx: Column) -> Column:
                # Subtract the preceding stop words to get the index of the next content word.
                chain_start = pos - stop_word_idx
                has_chain = words[pos].isin(anchors) & (chain_start < size(content))
                return when(
                    has_chain, self._signature(words[pos], content, chain_start)
                )

            stop_word_positions = F.filter(
                positions, lambda pos: words[pos].isin(stop_words)
            )
            return array_compact(transform(stop_word_positions, signature_at))

        fallback = transform(
            words, lambda word, pos: self._signature(word, words, pos + 1)
        )
        anchored = let(
            F.filter(words, lambda word: ~word.isin(stop_words)),
            build_anchor_signatures,
        )
        return let(
            anchored, lambda sigs: when(size(sigs) > 0, sigs).otherwise(fallback)
        )

    def _signature(self, anchor: Column, words: Column, start: Column) -> Column:
        offsets = range(self.distance - 1, self.chain * self.distance, self.distance)
        return xxhash64(anchor, *(get(words, start + offset) for offset in offsets))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 if both are empty, 0 if only one is."""

    def jaccard(overlap: Column) -> Column:
        return coalesce(
            try_divide(overlap, size(left) + size(right) - overlap), lit(1.0)
        )

    return let(size(array_intersect(left, right)), jaccard)


def length_partition(length: Column | str, threshold: float = THRESHOLD) -> Column:
    """Bucket set lengths so that sets matching at ``threshold`` are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return floor(
        log(greatest(as_column(length), lit(1))) / (EPSILON - math.log(threshold))
    )


def is_match(
    left: Column | str, right: Column | str, threshold: float = THRESHOLD
) -> Column:
    """Check whether Jaccard similarity meets the threshold, applying the length filter first."""
    lengths = size(left), size(right)
    gap = length_partition(lengths[0], threshold) - length_partition(
        lengths[1], threshold
    )
    is_candidate = (F.abs(gap) <= 1) & _passes_length_filter(*lengths, threshold)
    return is_candidate & (jaccard_similarity(left, right) >= threshold)


def spotsig_groups(
    docs: DataFrame, threshold: float = THRESHOLD, scheme: SpotSigs = SpotSigs()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``group_id`` per row.

    ``group_id`` is the smallest id in the row's connected component. There are no false negatives.
    Identical fingerprints are deduplicated, and two sets are compared only if their length
    partitions are equal or adjacent and they share one of their rarest signatures. Each set is
    first compared with the most central candidate, which clusters near-duplicates without an
    all-pairs comparison. After that, only sets in different groups are compared.

    Null and empty texts form one group, and long texts are not truncated. Duplicate rows are all
    returned, and a shared id does not link rows. A group's id is null only if all its ids are.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        document_key().alias("document"), scheme.fingerprint("text").alias("set")
    )
    set_hash = unhex(md5(col("set").cast("string")))
    with scratch_tables(docs.sparkSession) as save:
        members = save(
            fingerprints.withColumns({"name": set_hash, "n_signatures": size("set")})
        )
        sets = save(members.select("name", "set").dropDuplicates(["name"]))
        roots = _cluster_matching_sets(
            sets, _build_prefix_index(sets, threshold, save), threshold, save
        )
        labelled = stage(label_documents(members.drop("set"), "name", roots, save))
    group_id = col("earliest.doc_id").alias("group_id")
    return labelled.select("document.doc_id", "n_signatures", group_id)


def _passes_length_filter(
    left_len: Column, right_len: Column, threshold: float
) -> Column:
    return least(left_len, right_len) >= greatest(left_len, right_len) * (
        threshold - EPSILON
    )


def _build_prefix_index(sets: DataFrame, threshold: float, save: SaveFn) -> DataFrame:
    """Build a prefix-filter index with a set's ``name`` and ``length`` in each posting ``list``.

    With signatures sorted by ascending frequency, matching sets share one among the first
    ``length - ceil(threshold * length) + 1`` of each. Signatures that occur once are not indexed.
    ``rest`` is the set's suffix length, including the indexed signature.
    """
    entries = sets.select(
        "name", size("set").alias("length"), explode("set").alias("spot")
    )
    shared_counts = save(entries.groupBy("spot").count().filter(col("count") > 1))
    by_frequency = sort_array(collect_list(struct("count", "spot")))["spot"].alias(
        "spots"
    )
    sorted_sets = (
        entries.join(shared_counts, "spot").groupBy("name", "length").agg(by_frequency)
    )
    unindexed_len = ceil(col("length") * (threshold - EPSILON)).cast("int") - 1
    prefix = F.slice("spots", 1, greatest(size("spots") - unindexed_len, lit(0)))
    partition = length_partition("length", threshold)
    postings = sorted_sets.select("*", posexplode(prefix).alias("at", "spot"))
    postings = postings.withColumn(
        "partition", explode(array(partition, partition + 1))
    )
    key = xxhash64("spot", "partition")
    suffix_len = size("spots") - col("at")
    return save(
        postings.select(key.alias("list"), "name", "length", suffix_len.alias("rest"))
    )


def _cluster_matching_sets(
    sets: DataFrame, index: DataFrame, threshold: float, save: SaveFn
) -> DataFrame:
    def verify_candidates(candidates: DataFrame) -> DataFrame:
        length_filter = _passes_length_filter(
            col("length"), col("other_length"), threshold
        )
        edge_cols = least("name", "other").alias("name"), greatest(
            "name", "other"
        ).alias("other")
        pairs = candidates.filter(length_filter & (col("name") != col("other"))).select(
            *edge_cols
        )
        pairs = (
            pairs.distinct()
            .join(sets, "name")
            .join(sets.toDF("other", "other_set"), "other")
        )
        return save(
            pairs.filter(is_match("set", "other_set", threshold)).select(
                "name", "other"
            )
        )

    # Edits add rare signatures, so the set with the fewest is closest to the original document.
    pivot = struct(col("name").alias("other"), col("length").alias("other_length"))
    best_pivot = max_by(pivot, struct(col("rest") / col("length"), "name")).alias(
        "leader"
    )
    pivots = save(index.groupBy("list").agg(best_pivot).select("list", "leader.*"))
    pivot_edges = verify_candidates(index.join(pivots, "list"))
    roots = connected_components(pivot_edges, save).toDF("name", "group")

    with_roots = index.join(roots, "name", "left")
    grouped = save(with_roots.withColumn("group", coalesce("group", "name")))
    largest_group = F.max(struct("count", "group"))["group"].alias("group")
    largest_groups = save(
        grouped.groupBy("list", "group").count().groupBy("list").agg(largest_group)
    )
    minority_postings = save(
        grouped.join(largest_groups, ["list", "group"], "left_anti")
    )
    others = grouped.select("list", "name", "length", "rest", "group")
    others = others.toDF("list", "other", "other_length", "other_rest", "other_group")
    # Positional filter: from the first shared signature, both suffixes must allow enough overlap.
    min_overlap = (col("length") + col("other_length")) * (
        threshold / (1 + threshold) - EPSILON
    )
    # Filtering per distinct join key, not per posting, also reduces skew from long posting lists.
    join_keys = ["list", "other_length", "other_rest"]
    candidate_pairs = minority_postings.join(
        others.select(join_keys).distinct(), "list"
    )
    candidate_pairs = candidate_pairs.filter(
        least("rest", "other_rest") >= min_overlap
    ).join(others, join_keys)
    cross_group_edges = verify_candidates(
        candidate_pairs.filter(col("group") != col("other_group"))
    )
    return connected_components(roots.union(cross_group_edges), save)

"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

All shingles in the corpus are globally ordered, rarest first, and the ordering is partitioned into fragments. This
splits each text's shingle set into segments. Two texts are compared per fragment, and the partial overlaps are summed.

Prefix filtering limits candidates to texts that share a shingle early in the ordering. To avoid all-pairs comparison
within a cluster of near-duplicates, its members are first compared with one leader, and after that only texts in
different components are compared. Use `find_jaccard_pairs` to list the matching pairs themselves.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from onblocks.errors import JobError
from onblocks.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    lengths_to_offsets,
    unique_per_segment,
    hash_words,
    to_list_array,
    mix64,
    concat_ranges,
    find_run_offsets,
    count_values,
)
from onblocks.llm.components import (
    find_connected_components,
    with_component_id,
    with_root,
)
from onblocks.llm.corpus import digest, materialize, text_bytes
from onblocks.llm.packs import PACK_BYTES, Pack, PackedCorpus, deduplicate_texts
from onblocks.operators.joins import broadcast_if_small, hint_shuffle_join

# A shingle's sort key is the log2 of its frequency, followed by this many bits of its hash.
_HASH_BITS = 57
# Sort keys that are equal above these low bits form one fragment: half of a frequency band.
_FRAGMENT_BITS = 56

# Run another leader round while the number of unresolved pairs per posting exceeds this.
_PAIRS_PER_POSTING = 8

# Approximate number of texts per block when salting the join on a hot shingle.
BLOCK_TEXTS = 512

_SETS_SCHEMA = "text_no long, doc_id long, digest binary, size long, shared long, prefix array<long>, segments array<array<long>>"


def find_jaccard_components(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    pack_bytes: int = PACK_BYTES,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates and return the doc_id, text `digest`, `n_shingles` and `component_id` of every row.

    Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent` percent. The
    component id is the smallest doc_id in the connected component. A text shorter than `words` words has one shingle.
    A text that is null or has no words has none and matches nothing, not even its exact duplicates. Duplicate rows are
    preserved. The component id is null only if all its doc_ids are null. Other columns are ignored. Shingles are
    compared by hash.
    """
    _validate_parameters(words, percent, block_texts)
    shingle_sets = _build_shingle_sets(documents, words, percent, pack_bytes)
    components = _cluster_texts(shingle_sets, percent, block_texts)
    clustered = with_component_id(
        shingle_sets.select("text_no", "doc_id", "digest", "size"),
        "text_no",
        components,
        "doc_id",
    )
    doc_digests = documents.select(
        col("doc_id").cast("long"), digest(text_bytes()).alias("digest")
    )
    return doc_digests.join(
        clustered.select("digest", "size", "component_id"), "digest"
    ).select(
        "doc_id",
        "digest",
        col("size").alias("n_shingles"),
        when(col("size") > 0, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
    )


def find_jaccard_pairs(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each matching pair of distinct texts once: doc_id, digest, `partner_id`, `partner_digest`, `similarity`.

    Exact duplicates are represented by their smallest doc_id (null if all are null); join on the digest to recover
    them. Within a pair, the texts are ordered by id, nulls first, with ties broken by digest. Input is handled as in
    `find_jaccard_components`, which is far cheaper when only the clusters are needed: n near-duplicates of one text
    can produce n * (n - 1) / 2 pairs.
    """
    _validate_parameters(words, percent, block_texts)
    shingle_sets = _build_shingle_sets(documents, words, percent, PACK_BYTES)
    overlaps = _compute_matching_overlaps(
        _find_candidate_pairs(
            _explode_postings(shingle_sets, percent), percent, block_texts
        ),
        _explode_segments(shingle_sets),
        percent,
    )
    doc_keys = shingle_sets.select("text_no", struct("doc_id", "digest"))
    matches = overlaps.join(doc_keys.toDF("text_no", "one"), "text_no").join(
        doc_keys.toDF("partner", "other"), "partner"
    )
    first = least("one", "other")
    second = greatest("one", "other")
    similarity = col("overlap") / (col("size") + col("partner_size") - col("overlap"))
    ordered_pairs = matches.select(
        first["doc_id"], first["digest"], second["doc_id"], second["digest"], similarity
    )
    return ordered_pairs.toDF(
        "doc_id", "digest", "partner_id", "partner_digest", "similarity"
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component, with all its columns.

    Ties between different texts with that id are broken by the smallest digest. Components with a null id keep one
    row per distinct text.
    """
    components = find_jaccard_components(documents, words, percent)
    null_id_digest = when(col("doc_id").isNull(), col("digest"))
    min_id_groups = components.where(
        col("doc_id").eqNullSafe(col("component_id"))
    ).groupBy("doc_id", null_id_digest)
    canonical_keys = min_id_groups.agg(F.min("digest").alias("digest")).select(
        struct("doc_id", "digest").alias("key")
    )
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), digest(text_bytes()).alias("digest")
    )
    keyed_docs = documents.select(key.alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def salted_join(
    probe_df: DataFrame, build_df: DataFrame, on: list[str], block_rows: int
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys by splitting their `build_df` rows into blocks.

    Each probe row is replicated to every `block` of its key and joins about `block_rows` rows there. This keeps a
    task's work proportional to its input bytes, which Spark uses to split any partitions that are still skewed.
    """
    hot_keys = (
        build_df.groupBy(*on)
        .agg(ceil(F.count("*") / block_rows).alias("blocks"))
        .where(col("blocks") > 1)
    )
    hot_keys = broadcast_if_small(materialize(hot_keys))
    n_blocks = coalesce("blocks", lit(1))
    all_salts = explode(sequence(lit(0), n_blocks - 1))
    row_salt = pmod(xxhash64(*build_df.columns), n_blocks)
    probe_df, build_df = (
        side.join(hot_keys, on, "left").withColumn("block", salt).drop("blocks")
        for side, salt in ((probe_df, all_salts), (build_df, row_salt))
    )
    return probe_df.join(hint_shuffle_join(build_df), [*on, "block"])


def _validate_parameters(words: int, percent: int, block_texts: int) -> None:
    if words < 1 or not 0 < percent <= 100:
        raise JobError(
            "shingles need a word at least, and the similarity must be from 1 to 100 percent"
        )
    if block_texts < 1:
        raise JobError("a block needs a text at least")


def _build_shingle_sets(
    documents: DataFrame, words: int, percent: int, pack_bytes: int
) -> DataFrame:
    """Build the ordered shingle set of each distinct text."""
    corpus = PackedCorpus(deduplicate_texts(documents), pack_bytes)
    counts = corpus.tallies(
        lambda pack: count_values(_hash_shingles(pack.texts, words)[0])
    )
    return materialize(
        corpus.map_with_totals(
            counts,
            lambda pack, totals: _order_shingle_sets(pack, totals, words, percent),
            _SETS_SCHEMA,
        )
    )


def _hash_shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the size of each set."""
    shingle_sets, sizes = [], []
    for chunk in texts.chunks():
        word_hashes, _, offsets = hash_words(chunk)
        n_words = np.diff(offsets)
        # Zero padding stops shingles from spanning texts and completes the single shingle of a short text.
        starts = lengths_to_offsets(n_words + words)
        padded = np.zeros(starts[-1] + words, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = word_hashes
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(words):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA + padded[shift : shift + starts[-1]]
            )
        n_shingles = np.maximum(n_words - words + 1, n_words > 0)
        shingles, offsets = unique_per_segment(
            mix64(window_hashes[concat_ranges(starts[:-1], n_shingles)]),
            lengths_to_offsets(n_shingles),
        )
        shingle_sets.append(shingles)
        sizes.append(np.diff(offsets))
    return np.concatenate(shingle_sets), np.concatenate(sizes)


def _order_shingle_sets(
    pack: Pack, totals: np.ndarray, words: int, percent: int
) -> pa.Table:
    """Sort each text's shared shingles in the global order, split them into segments, and take the filtering prefix.

    Any matching text must share a shingle in the prefix. Shingles unique to one text sort first and add no overlap, so
    only their count is kept. A text with too many of them cannot match, and gets no segments or prefix.
    """
    shingles, sizes = _hash_shingles(pack.texts, words)
    frequency = totals[np.unique(shingles, return_inverse=True)[1]]
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    min_overlap = -(-sizes * percent // 100)
    n_shared = np.bincount(text_idx[frequency > 1], minlength=len(sizes))
    eligible_idx = np.flatnonzero((frequency > 1) & (n_shared >= min_overlap)[text_idx])

    band = np.log2(frequency[eligible_idx]).astype(np.int64)
    sort_keys = (band << _HASH_BITS) | (
        shingles[eligible_idx] >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    sort_keys, offsets = unique_per_segment(
        sort_keys, np.searchsorted(eligible_idx, lengths_to_offsets(sizes))
    )
    n_shared = np.diff(offsets)
    segment_offsets = find_run_offsets(
        np.repeat(np.arange(len(sizes)), n_shared), sort_keys >> _FRAGMENT_BITS
    )
    prefix_lens = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    return pa.table(
        {
            "text_no": pack.number + np.arange(len(sizes)),
            "doc_id": pack.about.field("doc_id"),
            "digest": pack.about.field("digest"),
            "size": sizes,
            "shared": n_shared,
            "prefix": to_list_array(
                sort_keys[concat_ranges(offsets[:-1], prefix_lens)],
                lengths_to_offsets(prefix_lens),
            ),
            "segments": to_list_array(
                to_list_array(sort_keys, segment_offsets),
                np.searchsorted(segment_offsets, offsets),
            ),
        }
    )


def _explode_postings(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index with one row per shingle in each text's prefix."""
    postings = shingle_sets.select(
        "text_no", "size", "shared", posexplode("prefix").alias("place", "shingle")
    )
    # If this is the first shingle that two texts share, `rest` is an upper bound on their overlap.
    postings = postings.select(
        "text_no", "size", "shingle", (col("shared") - col("place")).alias("rest")
    )
    # An anchor is a posting with enough shingles remaining for its text to be the smaller side of a match.
    return postings.withColumn(
        "anchor", _meets_jaccard_threshold(col("rest"), 2 * col("size"), percent)
    )


def _explode_segments(shingle_sets: DataFrame) -> DataFrame:
    """Return one row for each fragment in which a text has shared shingles."""
    segments = shingle_sets.select(
        "text_no", "size", explode("segments").alias("segment")
    )
    return segments.withColumn(
        "fragment", shiftright(col("segment")[0], _FRAGMENT_BITS)
    )


def _cluster_texts(
    shingle_sets: DataFrame, percent: int, block_texts: int
) -> DataFrame:
    """Return the connected components of matching texts as (node, root) pairs of text numbers."""
    postings = _explode_postings(shingle_sets, percent)
    segments = _explode_segments(shingle_sets)
    components = shingle_sets.select(
        col("text_no").alias("node"), col("text_no").alias("root")
    ).limit(0)
    for iteration in count():
        # Start with the text with the least unique content, as it is the most central. Later leaders are pseudorandom.
        leader_score = (
            xxhash64("text_no", lit(iteration))
            if iteration
            else col("rest") / col("size")
        )
        candidates = _pair_with_anchors(
            with_root(postings, "text_no", components), leader_score, percent
        )
        edges = materialize(_verify_pairs(candidates, segments, percent))
        if edges.isEmpty():
            break
        components = find_connected_components(components.union(edges))
        postings, exceeds_pair_limit = _find_unresolved_postings(postings, components)
        if not exceeds_pair_limit:
            break
    candidates = _find_cross_component_pairs(
        with_root(postings, "text_no", components), percent, block_texts
    )
    return find_connected_components(
        components.union(_verify_pairs(candidates, segments, percent))
    )


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (size_sum - overlap)


def _is_candidate_pair(percent: int) -> Column:
    max_overlap = least("rest", "other.rest")
    return (col("root") != col("other.root")) & _meets_jaccard_threshold(
        max_overlap, col("size") + col("other.size"), percent
    )


def _pair_with_anchors(
    postings: DataFrame, leader_score: Column, percent: int
) -> DataFrame:
    """Pair each posting with its shingle's highest-scoring anchor, producing at most one pair per posting."""
    best_anchor = F.max(
        struct(leader_score.alias("merit"), "text_no", "size", "rest", "root")
    )
    leaders = materialize(
        postings.where("anchor").groupBy("shingle").agg(best_anchor.alias("other"))
    )
    candidates = postings.join(leaders, "shingle").where(_is_candidate_pair(percent))
    return candidates.select(
        "text_no", col("other.text_no").alias("partner")
    ).distinct()


def _find_unresolved_postings(
    postings: DataFrame, components: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the postings of shingles that still have cross-component pairs, and whether the pairs exceed the limit."""
    groups = with_root(postings, "text_no", components).groupBy("shingle", "root")
    groups = groups.agg(
        F.count("*").cast("double").alias("texts"), count_if("anchor").alias("anchors")
    )
    n_pairs = F.sum("texts") * F.sum("anchors") - F.sum(col("texts") * col("anchors"))
    shingle_stats = groups.groupBy("shingle").agg(
        F.sum("texts").alias("texts"), n_pairs.alias("pairs")
    )
    shingle_stats = materialize(shingle_stats.where(col("pairs") > 0))
    exceeds_pair_limit = shingle_stats.agg(
        F.sum("pairs") > _PAIRS_PER_POSTING * F.sum("texts")
    ).first()[0]
    return materialize(postings.join(shingle_stats, "shingle", "left_semi")), bool(
        exceeds_pair_limit
    )


def _find_cross_component_pairs(
    postings: DataFrame, percent: int, block_texts: int
) -> DataFrame:
    """Return all candidate pairs across components, pruning whole components by their bounds first."""
    anchors = postings.where("anchor")
    bounds = struct(F.min("size").alias("size"), F.max("rest").alias("rest"), "root")
    component_bounds = materialize(
        anchors.groupBy("shingle", "root").agg(bounds.alias("other")).drop("root")
    )
    is_candidate = _is_candidate_pair(percent) & (col("other.size") <= col("size"))
    probes = salted_join(postings, component_bounds, ["shingle"], block_texts).where(
        is_candidate
    )
    probes = probes.select(*postings.columns, col("other.root").alias("group"))
    anchor_struct = struct("text_no", "size", "rest", "root").alias("other")
    component_anchors = anchors.select(
        "shingle", col("root").alias("group"), anchor_struct
    )
    joined = salted_join(probes, component_anchors, ["shingle", "group"], block_texts)
    is_ordered = (col("other.size") < col("size")) | (
        col("other.text_no") < col("text_no")
    )
    return (
        joined.where(is_candidate & is_ordered)
        .select("text_no", col("other.text_no").alias("partner"))
        .distinct()
    )


def _find_candidate_pairs(
    postings: DataFrame, percent: int, block_texts: int
) -> DataFrame:
    """Return all candidate pairs. Hot shingles are salted so that each pair of blocks has its own join key."""
    block_counts = materialize(
        postings.groupBy("shingle").agg(
            ceil(F.count("*") / block_texts).alias("blocks")
        )
    )
    postings = postings.join(block_counts, "shingle").withColumn("root", col("text_no"))
    row_salt = pmod(xxhash64("text_no"), "blocks")
    all_salts = explode(sequence(lit(0), col("blocks") - 1))
    anchor_struct = struct("text_no", "size", "rest", "root").alias("other")
    probes = postings.select(
        "*", row_salt.alias("block"), all_salts.alias("other_block")
    )
    anchors = postings.where("anchor").select(
        "shingle",
        anchor_struct,
        all_salts.alias("block"),
        row_salt.alias("other_block"),
    )
    joined = probes.join(
        hint_shuffle_join(anchors), ["shingle", "block", "other_block"]
    )
    is_ordered = struct("other.size", "other.text_no") < struct("size", "text_no")
    return (
        joined.where(_is_candidate_pair(percent) & is_ordered)
        .select("text_no", col("other.text_no").alias("partner"))
        .distinct()
    )


def _verify_pairs(
    candidates: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    return _compute_matching_overlaps(candidates, segments, percent).select(
        "text_no", "partner"
    )


def _compute_matching_overlaps(
    candidates: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the Jaccard threshold."""
    partner_segments = segments.toDF(
        "partner", "partner_size", "partner_segment", "fragment"
    )
    segment_pairs = candidates.join(segments, "text_no").join(
        partner_segments, ["partner", "fragment"]
    )
    partial_overlap = size(array_intersect("segment", "partner_segment"))
    overlaps = segment_pairs.groupBy("text_no", "partner", "size", "partner_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    is_match = _meets_jaccard_threshold(
        col("overlap"), col("size") + col("partner_size"), percent
    )
    return overlaps.where(is_match)

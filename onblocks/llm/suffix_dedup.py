"""Exact substring deduplication across documents, using partitioned suffix arrays.

A window is the first `min_bytes` bytes of a suffix. Its minimizer is the minimum hash of its k-mers, so equal windows
have equal minimizers and adjacent windows usually share one. Suffixes are partitioned by minimizer, shuffled as chunks
of adjacent windows, and ordered by deep-shallow sorting. Hashes are used only to partition suffixes and to prune those
whose minimizer occurs in no other text. Duplicate spans are always confirmed by comparing the actual bytes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    struct,
    when,
)

from onblocks.errors import JobError
from onblocks.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    lengths_to_offsets,
    unique_per_segment,
    iter_chunk_ranges,
    to_list_array,
    mix64,
    sliding_uint64,
    concat_ranges,
    find_run_offsets,
    count_values,
)
from onblocks.llm.corpus import digest, materialize, text_bytes
from onblocks.llm.packs import (
    PACK_BYTES,
    Pack,
    PackedCorpus,
    compress_segments,
    deduplicate_texts,
    decompress_segments,
)
from onblocks.llm.suffix_sort import SHALLOW_BYTES, sort_suffixes

# To limit skew, windows whose minimizer occurs in more texts than this are partitioned individually by content hash.
HOT_KEY_THRESHOLD = 10_000

_SUFFIXES_PER_ARRAY = 2**15
_CHUNK_BATCH_SIZE = 2**15

# Fill value that makes null ids sort last.
_MAX_DOC_ID = np.iinfo(np.int64).max

# A chunk is `windows` adjacent windows from byte offset `start` of their pack. Equal windows get the same `route` key.
_CHUNK_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("route", "<u2"), ("windows", "u1")]
)
_SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])


def mark_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = 50,
    hot_texts: int = HOT_KEY_THRESHOLD,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Add a `repeats` column with the maximal duplicate byte ranges [`start`, `end`) of each row's text.

    A byte is a duplicate if it is in a substring of `min_bytes` bytes that also occurs in a document with a smaller
    doc_id. Null text is treated as empty. Rows with the same id are never deduplicated against each other, even if
    identical, and null ids sort last. All columns are preserved, except that an existing `repeats` is replaced.
    """
    if not SHALLOW_BYTES <= min_bytes <= 512:
        raise JobError(f"min_bytes must be from {SHALLOW_BYTES} to 512")
    corpus = PackedCorpus(deduplicate_texts(documents), pack_bytes)
    n_ranges = corpus.n_ranges
    chunks = corpus.map_with_totals(
        corpus.tallies(lambda pack: _count_texts_per_minimizer(pack.texts, min_bytes)),
        lambda pack, totals: _partition_chunks(
            pack, totals, min_bytes, hot_texts, n_ranges
        ),
        "hash_range long, pack long, pieces binary, content binary, spans binary",
    )
    duplicate_spans = chunks.groupBy("hash_range").applyInArrow(
        lambda partition: _find_duplicate_spans(partition, min_bytes),
        "pack long, spans binary",
    )
    by_pack = (
        corpus.packs.drop("texts")
        .groupBy("pack")
        .cogroup(duplicate_spans.groupBy("pack"))
    )
    schema = "key struct<digest: binary, doc_id: long>, repeats array<struct<start: long, end: long>>"
    spans_by_text = materialize(by_pack.applyInArrow(_group_spans_by_text, schema))

    join_key = struct(
        digest(text_bytes()).alias("digest"), col("doc_id").cast("long").alias("doc_id")
    )
    keyed_rows = documents.drop("repeats").select(
        join_key.alias("key"), struct("*").alias("row")
    )
    # A row with no match in the join is an exact duplicate of an earlier text.
    n_bytes = length(text_bytes("row.text")).cast("long")
    full_span = array(struct(lit(0).cast("long").alias("start"), n_bytes.alias("end")))
    repeats = coalesce("repeats", when(n_bytes >= min_bytes, full_span), array())
    return keyed_rows.join(spans_by_text, "key", "left").select(
        "row.*", repeats.alias("repeats")
    )


def deduplicated_bytes() -> Column:
    """Return the bytes of `text` with the `repeats` spans removed. This may split a multi-byte character."""
    return _remove_duplicate_spans(b"".join, "binary", pa.binary())


def deduplicated_text() -> Column:
    """Return `text` with the `repeats` spans removed. Partially removed characters are dropped entirely."""
    return _remove_duplicate_spans(
        lambda parts: "".join(part.decode(errors="ignore") for part in parts),
        "string",
        pa.string(),
    )


def _remove_duplicate_spans(
    join_fn: Callable[[list[bytes]], bytes | str],
    spark_type: str,
    arrow_type: pa.DataType,
) -> Column:
    def remove_spans(text: bytes, spans: list[dict]) -> bytes | str:
        bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
        return join_fn(
            [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        )

    def deduplicate_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.array(
            (
                remove_spans(text.as_py(), spans.as_py())
                for text, spans in zip(texts, repeats)
            ),
            arrow_type,
        )

    return arrow_udf(deduplicate_batch, spark_type)(text_bytes(), "repeats")


def _kmers_per_window(min_bytes: int) -> int:
    """Return the number of k-mers in a window, where k is about two thirds of the window length."""
    return min_bytes - 8 * (min_bytes // 12) + 1


def _find_minimizer_runs(
    texts: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and minimizer of each run of windows that share a minimizer within a text."""
    n_kmers = _kmers_per_window(min_bytes)
    runs, offset = [], 0
    for batch in texts.chunks(2**16):
        n_bytes = len(batch.data)
        word_hashes = mix64(
            sliding_uint64(batch.data.tobytes() + bytes(min_bytes)).copy()
        )
        min_hashes = np.zeros(n_bytes + n_kmers, np.uint64)
        for word_offset in range(0, min_bytes - n_kmers, 8):
            min_hashes *= GOLDEN_GAMMA
            min_hashes += word_hashes[word_offset : word_offset + len(min_hashes)]
        n_covered = 1
        while n_covered < n_kmers:
            step = min(n_covered, n_kmers - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered += step

        tail_starts = np.maximum(batch.bounds[1:] - min_bytes + 1, batch.bounds[:-1])
        is_run_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
        is_run_start[batch.bounds] = is_run_start[tail_starts] = True
        is_full_window = np.ones(n_bytes, bool)
        is_full_window[concat_ranges(tail_starts, batch.bounds[1:] - tail_starts)] = (
            False
        )
        bounds = np.flatnonzero(is_run_start)
        starts, n_windows = (
            column.compress(is_full_window[bounds[:-1]])
            for column in (bounds[:-1], np.diff(bounds))
        )
        runs.append((starts + offset, n_windows, mix64(min_hashes[starts])))
        offset += n_bytes
    return tuple(np.concatenate(column) for column in zip(*runs))


def _count_texts_per_minimizer(
    texts: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, _, minimizers = _find_minimizer_runs(texts, min_bytes)
    return count_values(
        unique_per_segment(minimizers, np.searchsorted(starts, texts.bounds))[0]
    )


class _PendingChunks:
    """A pack's chunks awaiting the shuffle, and the duplicate spans already resolved map-side."""

    def __init__(self, pack: Pack, min_bytes: int):
        self.min_bytes = min_bytes
        self.settled: list[tuple[np.ndarray, np.ndarray]] = []
        self._bounds = pack.texts.bounds
        self._doc_ids = pack.about.field("doc_id").fill_null(_MAX_DOC_ID).to_numpy()
        width = -(-(min_bytes + _kmers_per_window(min_bytes) - 1) // 8) * 8
        self._rows = sliding_window_view(
            np.concatenate([pack.texts.data, np.zeros(width, np.uint8)]), width
        )
        self._inside = (
            np.arange(width)
            < np.arange(_kmers_per_window(min_bytes) + 1)[:, None] + min_bytes - 1
        )

    def doc_ids(self, starts: np.ndarray) -> np.ndarray:
        """Return the doc_id of each chunk."""
        return self._doc_ids[np.searchsorted(self._bounds, starts, side="right") - 1]

    def content(self, starts: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
        """Return the concatenated bytes of the given chunks."""
        return self._in_blocks(
            lambda idx: self._rows[starts[idx]][self._inside[n_windows[idx]]],
            len(starts),
        )

    def settle_copies(
        self, starts: np.ndarray, n_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record chunks also found in an earlier document of the pack. Return a mask of the rest, and all hashes."""

        def get_words(idx: np.ndarray | slice) -> np.ndarray:
            return (self._rows[starts[idx]] * self._inside[n_windows[idx]]).view(
                np.uint64
            )

        powers = np.cumprod(np.full(self._rows.shape[1] // 8, GOLDEN_GAMMA))
        hashes = self._in_blocks(
            lambda idx: mix64(mix64(get_words(idx)) @ powers), len(starts)
        )
        doc_ids = self.doc_ids(starts)
        order = np.lexsort((doc_ids, hashes))
        run_offsets = find_run_offsets(hashes[order])
        earliest = np.repeat(order[run_offsets[:-1]], np.diff(run_offsets))
        is_candidate = (doc_ids[order] > doc_ids[earliest]) & (
            n_windows[order] == n_windows[earliest]
        )
        dups, earliest = order[is_candidate], earliest[is_candidate]
        dups = dups[
            self._in_blocks(
                lambda idx: (get_words(dups[idx]) == get_words(earliest[idx])).all(1),
                len(dups),
            )
        ]
        self.settled.append(
            (starts[dups], starts[dups] + n_windows[dups] + self.min_bytes - 1)
        )
        is_pending = np.ones(len(starts), bool)
        is_pending[dups] = False
        return is_pending, hashes

    @staticmethod
    def _in_blocks(batch_fn: Callable[[slice], np.ndarray], count: int) -> np.ndarray:
        return np.concatenate(
            [
                batch_fn(slice(i, i + _CHUNK_BATCH_SIZE))
                for i in range(0, count + 1, _CHUNK_BATCH_SIZE)
            ]
        )


def _partition_chunks(
    pack: Pack, totals: np.ndarray, min_bytes: int, hot_texts: int, n_ranges: int
) -> pa.Table:
    """Return one row of chunks per hash range, plus a final row with the duplicate spans resolved map-side."""
    starts, n_windows, minimizers = _find_minimizer_runs(pack.texts, min_bytes)
    n_texts = totals[np.unique(minimizers, return_inverse=True)[1]]
    # Periodic text produces very long minimizer runs, so split them at the maximum run length of non-periodic text.
    max_windows = _kmers_per_window(min_bytes)
    n_chunks = np.where(n_texts > 1, -(-n_windows // max_windows), 0)
    run_idx = np.repeat(np.arange(len(starts)), n_chunks)
    offset_in_run = max_windows * concat_ranges(np.zeros_like(starts), n_chunks)
    starts = starts[run_idx] + offset_in_run
    n_windows = np.minimum(n_windows[run_idx] - offset_in_run, max_windows)

    chunks = _PendingChunks(pack, min_bytes)
    is_pending, _ = chunks.settle_copies(starts, n_windows)
    is_hot = n_texts[run_idx] > hot_texts
    hot_starts = concat_ranges(
        starts[is_pending & is_hot], n_windows[is_pending & is_hot]
    )
    is_hot_pending, hot_hashes = chunks.settle_copies(
        hot_starts, np.ones_like(hot_starts)
    )
    hot_starts = hot_starts[is_hot_pending]
    is_cold_pending = is_pending & ~is_hot
    hashes = np.concatenate(
        [minimizers[run_idx[is_cold_pending]], hot_hashes[is_hot_pending]]
    )
    starts = np.concatenate([starts[is_cold_pending], hot_starts])
    n_windows = np.concatenate([n_windows[is_cold_pending], np.ones_like(hot_starts)])

    hash_range = ((hashes >> np.uint64(16)) % np.uint64(n_ranges)).view(np.int64)
    order = np.argsort(hash_range, kind="stable")
    hash_range = hash_range[order]
    starts = starts[order]
    n_windows = n_windows[order]
    records = np.rec.fromarrays(
        [chunks.doc_ids(starts), starts, hashes[order], n_windows], dtype=_CHUNK_DTYPE
    )
    bounds = np.append(find_run_offsets(hash_range), len(order))
    resolved_spans = _merged(
        *(np.concatenate(column) for column in zip(*chunks.settled))
    )
    span_bounds = np.append(np.zeros(len(bounds) - 1, np.int64), len(resolved_spans[0]))
    return pa.table(
        {
            "hash_range": np.append(
                hash_range[bounds[:-2]], hash((pack.number,)) % n_ranges
            ),
            "pack": np.full(len(bounds) - 1, pack.number),
            "pieces": compress_segments(np.asarray(records), bounds),
            "content": compress_segments(
                chunks.content(starts, n_windows),
                lengths_to_offsets(n_windows + min_bytes - 1)[bounds],
            ),
            "spans": compress_segments(
                np.asarray(np.rec.fromarrays(resolved_spans, dtype=_SPAN_DTYPE)),
                span_bounds,
            ),
        }
    )


def _find_duplicate_spans(partition: pa.Table, min_bytes: int) -> pa.Table:
    """Sort the suffixes of one hash range, batched by routing key, and return each pack's duplicate spans."""
    chunks, chunk_bounds = decompress_segments(partition["pieces"], _CHUNK_DTYPE)
    content, _ = decompress_segments(partition["content"], np.uint8)
    n_windows = chunks["windows"].astype(np.int64)
    lengths = n_windows + min_bytes - 1
    offsets = lengths_to_offsets(lengths)
    # Put the input row index in the high 32 bits, above the pack offset, so spans from different packs never merge.
    source_offsets = (
        np.repeat(np.arange(len(partition)) << 32, np.diff(chunk_bounds))
        + chunks["start"]
    )

    resolved_spans, bounds = decompress_segments(partition["spans"], _SPAN_DTYPE)
    row_prefix = np.repeat(np.arange(len(partition)) << 32, np.diff(bounds))
    spans = [(row_prefix + resolved_spans["start"], row_prefix + resolved_spans["end"])]

    route_order = np.argsort(chunks["route"], kind="stable")
    route_bounds = find_run_offsets(chunks["route"][route_order])
    for first, stop in iter_chunk_ranges(
        lengths_to_offsets(n_windows[route_order])[route_bounds], _SUFFIXES_PER_ARRAY
    ):
        batch = route_order[route_bounds[first] : route_bounds[stop]]
        data = content[concat_ranges(offsets[batch], lengths[batch])]
        batch_offsets = lengths_to_offsets(lengths[batch])
        suffixes, group_bounds = sort_suffixes(
            data, concat_ranges(batch_offsets[:-1], n_windows[batch]), min_bytes
        )
        doc_ids = np.repeat(chunks["doc_id"][batch], lengths[batch])[suffixes]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
        )

        is_duplicate = np.zeros(len(data) + 1, bool)
        is_duplicate[suffixes[doc_ids > min_doc_ids] + 1] = True
        starts, stops = (
            np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(-1, 2).T
        )
        chunk_idx = np.searchsorted(batch_offsets, starts, side="right") - 1
        shift = source_offsets[batch[chunk_idx]] - batch_offsets[chunk_idx]
        spans.append((starts + shift, stops + shift + min_bytes - 1))

    starts, ends = _merged(*(np.concatenate(column) for column in zip(*spans)))
    bounds = find_run_offsets(starts >> 32)
    duplicate_spans = np.rec.fromarrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], dtype=_SPAN_DTYPE
    )
    pack_ids = partition["pack"].take(starts[bounds[:-1]] >> 32)
    return pa.table(
        {
            "pack": pack_ids,
            "spans": compress_segments(np.asarray(duplicate_spans), bounds),
        }
    )


def _group_spans_by_text(pack: pa.Table, found: pa.Table) -> pa.Table:
    bounds = lengths_to_offsets(pack["lengths"][0].values.to_numpy())
    spans, _ = decompress_segments(found["spans"], _SPAN_DTYPE)
    text_idx = np.searchsorted(bounds, spans["start"], side="right") - 1
    shift = (text_idx << 32) - bounds[text_idx]
    starts, ends = _merged(spans["start"] + shift, spans["end"] + shift, touching=True)
    repeats = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    list_offsets = np.searchsorted(starts >> 32, np.arange(len(bounds)))
    return pa.table(
        {
            "key": pack["about"][0].values,
            "repeats": to_list_array(repeats, list_offsets),
        }
    )


def _merged(
    starts: np.ndarray, ends: np.ndarray, touching: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Adjacent spans may belong to different texts, so they merge only with `touching`."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= ends[:-1] + touching
    return starts[is_gap[:-1]], ends[is_gap[1:]]

"""Store a corpus in compressed batches (packs) and compute exact corpus-wide counts of the keys they contain.

Shingles, words and fingerprints outnumber documents by hundreds to one, so they are not shuffled as individual rows.
Each pack pre-aggregates its keys and emits one sorted array per hash range. Each range merges these partial counts and
returns to every pack the totals for its keys. Even a hot key reaches its range only once per sender.

The numbers of packs and ranges both grow with the corpus. Above FAN_OUT ranges, counts are tree-aggregated through
intermediate reducers (relays) that cover wider ranges. This keeps arrays long and limits each task's fan-in to roughly
FAN_OUT senders.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from onblocks.llm.arrays import (
    Texts,
    lengths_to_offsets,
    iter_chunk_ranges,
    to_list_array,
    find_run_offsets,
)
from onblocks.llm.corpus import digest, materialize, get_shuffle_partitions, text_bytes

PACK_BYTES = 6 * 2**20
FAN_OUT = 2**14

_COUNTS_SCHEMA = (
    "hash_range long, wider_range long, sender long, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "hash_range long, wider_range long, sender long, totals binary"


@dataclass(frozen=True)
class Pack:
    """A decompressed pack within a task. Its texts have consecutive, corpus-unique IDs starting at `number`."""

    number: int
    texts: Texts
    about: pa.StructArray

    @classmethod
    def each_of(cls, rows: pa.RecordBatch | pa.Table) -> Iterator["Pack"]:
        """Lazily decompress and yield one pack per row."""
        for pack_id, lengths, texts, metadata in zip(
            rows["pack"], rows["lengths"], rows["texts"], rows["about"]
        ):
            data = np.frombuffer(zstandard.decompress(texts.as_buffer()), np.uint8)
            yield cls(
                pack_id.as_py(),
                Texts(data, lengths_to_offsets(lengths.values.to_numpy())),
                metadata.values,
            )

    def column(self, name: str) -> np.ndarray:
        """Return a metadata column as a NumPy array. The column must not contain nulls."""
        return self.about.field(name).to_numpy(zero_copy_only=False)


def compress_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` and return a binary column with one compressed segment per row."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [
            compress(values[start:end].tobytes())
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def decompress_segments(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a column built by `compress_segments`, returning the concatenated values and segment offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    segments = [decompress(segment.as_buffer()) for segment in column]
    return (
        np.frombuffer(b"".join(segments), dtype),
        lengths_to_offsets([len(segment) for segment in segments])
        // np.dtype(dtype).itemsize,
    )


def deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return each distinct text with its digest and smallest doc_id. Tasks deduplicate locally before the shuffle."""
    texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.groupBy(digest(col("text")).alias("digest")).agg(
        F.min("doc_id").alias("doc_id"), first("text").alias("text")
    )


def merge_partial_counts(
    partial_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a hash range's distinct keys, their totals, each input key's index into them, and per-sender offsets."""
    keys, sender_offsets = decompress_segments(partial_counts["keys"], np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    run_offsets = find_run_offsets(keys)
    totals = np.add.reduceat(
        decompress_segments(partial_counts["counts"], np.int64)[0][order],
        run_offsets[:-1],
    )
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = np.repeat(np.arange(len(totals)), np.diff(run_offsets))
    return keys[run_offsets[:-1]], totals, inverse_indices, sender_offsets


class PackedCorpus:
    """Texts checkpointed in packs of about `pack_bytes`, so that multiple passes see the same batches.

    `texts` must have a non-null binary `text` column. Its other columns are stored as metadata in the `about` struct.
    """

    def __init__(self, texts: DataFrame, pack_bytes: int = PACK_BYTES):
        def build_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_texts = Texts.of(batch["text"])
                for start, stop in iter_chunk_ranges(batch_texts.bounds, pack_bytes):
                    chunk = batch_texts.part(start, stop)
                    list_offsets = np.array([0, stop - start])
                    yield pa.record_batch(
                        {
                            "pack": batch["number"][start : start + 1],
                            "lengths": to_list_array(
                                np.diff(chunk.bounds), list_offsets
                            ),
                            "about": to_list_array(
                                batch["about"][start:stop], list_offsets
                            ),
                            "texts": pa.array(
                                [zstandard.compress(chunk.data.tobytes())], pa.binary()
                            ),
                        }
                    )

        metadata = struct(*texts.drop("text").columns)
        texts_with_ids = texts.select(
            monotonically_increasing_id().alias("number"),
            metadata.alias("about"),
            "text",
        )
        metadata_type = texts_with_ids.schema["about"].dataType.simpleString()
        schema = f"pack long, lengths array<long>, about array<{metadata_type}>, texts binary"
        self.packs = materialize(texts_with_ids.mapInArrow(build_packs, schema))
        self.n_bytes = (
            self.packs.select(explode("lengths").alias("length"))
            .agg(F.sum("length"))
            .first()[0]
            or 0
        )
        # Size the hash ranges so that each receives about as many keys as one pack emits, regardless of corpus size.
        self.n_ranges = max(
            get_shuffle_partitions(texts.sparkSession), -(-self.n_bytes // pack_bytes)
        )

    def tallies(
        self, count_fn: Callable[[Pack], tuple[np.ndarray, np.ndarray]]
    ) -> list[DataFrame]:
        """Return the partial counts at each aggregation stage, keyed by `hash_range`.

        In the final stage, each range holds all counts for its keys. `count_fn` must return a pack's distinct 64-bit
        hashes in ascending order, along with their counts.
        """
        n_stages = max(1, math.ceil(math.log(self.n_ranges, FAN_OUT)))
        fan_out = math.ceil(self.n_ranges ** (1 / n_stages))

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pack in (pack for batch in batches for pack in Pack.each_of(batch)):
                yield from _partition_by_hash_range(
                    pack.number, *count_fn(pack), fan_out, fan_out
                ).to_batches()

        stages = [self.packs.mapInArrow(emit_partial_counts, _COUNTS_SCHEMA)]
        for stage in range(1, n_stages):
            stages[-1] = materialize(
                stages[-1].withColumn(
                    "relay", pmod(xxhash64("sender"), fan_out ** (n_stages - stage))
                )
            )
            stages.append(
                _aggregate_at_relays(stages[-1], fan_out ** (stage + 1), fan_out)
            )
        return stages

    def map_with_totals(
        self,
        stages: list[DataFrame],
        map_fn: Callable[[Pack, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `map_fn` with each pack and the corpus-wide totals of its keys, in the order it emitted them."""

        def process_pack(pack_row: pa.Table, answers: pa.Table) -> pa.Table:
            (pack,) = Pack.each_of(pack_row)
            return map_fn(pack, _unpack_totals(answers))

        responses = (
            stages[-1]
            .groupBy("hash_range")
            .applyInArrow(lambda sent: _build_responses(sent, None), _RESPONSE_SCHEMA)
        )
        for partial_counts in reversed(stages[:-1]):
            by_relay = partial_counts.groupBy("hash_range", "relay").cogroup(
                responses.groupBy("wider_range", "sender")
            )
            responses = by_relay.applyInArrow(_build_responses, _RESPONSE_SCHEMA)
        return (
            self.packs.groupBy("pack")
            .cogroup(materialize(responses).groupBy("sender"))
            .applyInArrow(process_pack, schema)
        )


def _partition_by_hash_range(
    sender: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int, fan_out: int
) -> pa.Table:
    hash_range = ((keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).view(
        np.int64
    )
    offsets = find_run_offsets(hash_range)
    return pa.table(
        {
            "hash_range": hash_range[offsets[:-1]],
            "wider_range": hash_range[offsets[:-1]] // fan_out,
            "sender": np.full(len(offsets) - 1, sender),
            "keys": compress_segments(keys, offsets),
            "counts": compress_segments(counts, offsets),
        }
    )


def _aggregate_at_relays(
    partial_counts: DataFrame, n_ranges: int, fan_out: int
) -> DataFrame:
    def merge_and_partition(sent: pa.Table) -> pa.Table:
        keys, totals, *_ = merge_partial_counts(sent)
        return _partition_by_hash_range(
            sent["relay"][0].as_py(), keys, totals, n_ranges, fan_out
        )

    return partial_counts.groupBy("hash_range", "relay").applyInArrow(
        merge_and_partition, _COUNTS_SCHEMA
    )


def _build_responses(sent: pa.Table, answers: pa.Table | None) -> pa.Table:
    """Build a response per sender with the totals for its keys. Relays forward the totals received in `answers`."""
    _, totals, inverse_indices, sender_offsets = merge_partial_counts(sent)
    totals = totals if answers is None else _unpack_totals(answers)
    routing_keys = sent.select(["hash_range", "wider_range", "sender"])
    return routing_keys.append_column(
        "totals", compress_segments(totals[inverse_indices], sender_offsets)
    )


def _unpack_totals(answers: pa.Table) -> np.ndarray:
    return decompress_segments(answers.sort_by("hash_range")["totals"], np.int64)[0]

"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from onblocks.llm.arrays import (
    Texts,
    lengths_to_offsets,
    iter_chunk_ranges,
    to_list_array,
)
from onblocks.llm.corpus import text_bytes

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SEGMENT_CHARS = 2**15

_OUTPUT_BYTES = 2**20

# The Unicode White_Space set, which tiktoken uses for \s. Python's \s matches four additional characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITESPACE_RUN = re.compile(f"[{_SPACE}]*")
_UP_TO_LAST_NON_SPACE = re.compile(f".*[^{_SPACE}]", re.DOTALL)
# A SPLIT_PATTERN match never crosses from non-whitespace to whitespace, or from a letter or digit to punctuation.
# Kana, Han and CJK commas and full stops are included so that texts without spaces can be split too.
_SAFE_BOUNDARY = re.compile(
    rf"(?<=[^{_SPACE}])(?=[{_SPACE}])|(?<=[0-9A-Za-z\u3041-\u3096\u4e00-\u9fa5])(?=[,.:;!?/\"\u3001\u3002\uff0c])"
)


def split_at_safe_boundaries(
    text: str, segment_chars: int
) -> Iterator[tuple[str, bool]]:
    """Split a text into segments of about `segment_chars` characters, only at SPLIT_PATTERN match boundaries.

    Yields (segment, is_whitespace), where the flag marks a segment that is a single whitespace match. These runs are
    handled separately because the pattern's lookahead overflows tiktoken's stack on very long ones.
    """
    start = 0
    while len(text) - start > segment_chars:
        whitespace_end = _WHITESPACE_RUN.match(text, start).end()
        is_whitespace = whitespace_end - start > 1
        if is_whitespace:
            # If more text follows, the last character of the whitespace run belongs to the next match.
            end = whitespace_end - (whitespace_end < len(text))
        else:
            non_space_end = _UP_TO_LAST_NON_SPACE.match(
                text, start, start + segment_chars + 1
            ).end()
            boundary = _SAFE_BOUNDARY.search(text, non_space_end)
            end = boundary.start() if boundary else len(text)
        yield text[start:end], is_whitespace
        start = end
    yield text[start:], False


class BpeCodec:
    """Per-task BPE encoder and decoder, built from the contents of a rank file."""

    def __init__(self, rank_data: bytes, segment_chars: int = SEGMENT_CHARS):
        entries = (line.split() for line in rank_data.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._splitting = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._unsplit = tiktoken.Encoding(
            "unsplit", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._segment_chars = segment_chars

    def encode(self, text: bytes) -> np.ndarray:
        """Encode an entire text as token ids."""
        return np.concatenate(
            [
                np.array(
                    (
                        self._unsplit if is_whitespace else self._splitting
                    ).encode_ordinary(segment),
                    np.int32,
                )
                for segment, is_whitespace in split_at_safe_boundaries(
                    text.decode(errors="replace"), self._segment_chars
                )
            ]
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is out of vocabulary."""
        chunks = (
            ids[start : start + SEGMENT_CHARS].tolist()
            for start in range(0, len(ids), SEGMENT_CHARS)
        )
        try:
            return b"".join(map(self._splitting.decode_bytes, chunks))
        except (KeyError, OverflowError):
            return None


def encode_texts(
    documents: DataFrame,
    rank_file: str,
    keep_columns: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Tokenise each row's full text, returning `keep_columns` and `token_ids`, without special tokens or a shuffle.

    With `round_trip`, the same task also decodes the ids into `decoded`. Null or empty text produces an empty list, and
    invalid UTF-8 is replaced with U+FFFD. Each input row produces one output row, including duplicates. Other columns
    are ignored.
    """
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or BpeCodec(broadcast_ranks.value, segment_chars)
            texts = Texts.of(batch["text"])
            for start, stop in iter_chunk_ranges(texts.bounds, _OUTPUT_BYTES):
                encoded = [codec.encode(text) for text in texts.part(start, stop)]
                columns = {
                    "kept": batch["kept"][start:stop],
                    "token_ids": to_list_array(
                        np.concatenate(encoded),
                        lengths_to_offsets([len(ids) for ids in encoded]),
                    ),
                }
                if round_trip:
                    columns["decoded"] = pa.array(
                        [codec.decode(ids) for ids in encoded], pa.binary()
                    )
                yield pa.record_batch(columns)

    df = documents.select(
        struct(*keep_columns).alias("kept"), text_bytes().alias("text")
    )
    new_fields = StructType.fromDDL(
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return df.mapInArrow(
        encode_batches, StructType([df.schema["kept"], *new_fields])
    ).select("kept.*", *new_fields.names)


def decode_tokens(
    encoded: DataFrame, rank_file: str, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids` to raw bytes, returning `keep_columns` and `decoded`.

    The result is binary rather than a string because a slice of ids may end partway through a character. It is null if
    the list is null, or contains a null or an out-of-vocabulary id.
    """
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or BpeCodec(broadcast_ranks.value)
            decoded = [
                (
                    codec.decode(ids.values.to_numpy())
                    if ids.is_valid and not ids.values.null_count
                    else None
                )
                for ids in batch["token_ids"]
            ]
            yield pa.record_batch(
                {"kept": batch["kept"], "decoded": pa.array(decoded, pa.binary())}
            )

    df = encoded.select(struct(*keep_columns).alias("kept"), "token_ids")
    schema = StructType([df.schema["kept"]]).add("decoded", "binary")
    return df.mapInArrow(decode_batches, schema).select("kept.*", "decoded")

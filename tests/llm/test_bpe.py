import base64
import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from onblocks.llm import queries
from onblocks.llm.bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    decode_tokens,
    encode_texts,
    split_at_safe_boundaries,
)
from onblocks.llm.corpus import resolve_tokenizer_path
from onblocks.workspace import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def rank_file():
    return resolve_tokenizer_path(queries.RANK_FILE)


@pytest.fixture(scope="module")
def library(rank_file):
    entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("size", [1, 2, 7])
def test_splitting_text_preserves_token_ids(rank_file, library, size):
    codec = BpeCodec(Path(rank_file).read_bytes(), size)
    rng = random.Random(size)
    fragments = [" ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\u3000"]
    fragments += ["'", "'s", "ll", "the", "7", ".", "!?", "語", "。", "é"]
    for _ in range(2000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert codec.encode(text.encode()).tolist() == library.encode_ordinary(
            text
        ), repr(text)


def test_splits_long_texts_even_without_whitespace():
    for text in (generate_text(1, 5000), "日本語の文。" * 5000):
        assert (
            max(len(segment) for segment, _ in split_at_safe_boundaries(text, 100))
            < 120
        )


def test_round_trips_whitespace_too_long_for_split_pattern(rank_file):
    codec = BpeCodec(Path(rank_file).read_bytes())
    text = b"start" + b" " * 1_500_000 + b"end"
    assert codec.decode(codec.encode(text)) == text


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, rank_file, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(2, 30_000)]),
        (None, "no id"),
        (3, "x"),
    ]
    encoded_df = encode_texts(make_documents_df(spark, rows), rank_file)
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, library.encode_ordinary(text or "")) for doc_id, text in rows
    )
    assert collect_sorted_rows(decode_tokens(encoded_df, rank_file)) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert (
        encode_texts(make_documents_df(spark, []), rank_file, round_trip=True).count()
        == 0
    )


def test_decode_returns_raw_bytes_or_null(spark, rank_file, library):
    lead_byte_token = library.encode_single_token(b"\xe6")
    rows = [(1, [lead_byte_token]), (2, None), (3, [10**6]), (4, [-1]), (5, [None])]
    decoded_df = decode_tokens(
        create_local_df(spark, rows, "doc_id long, token_ids array<int>"), rank_file
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, b"\xe6"),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_sample_document_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == sorted(
        expected
    )

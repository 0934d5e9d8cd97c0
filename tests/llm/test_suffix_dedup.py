import hashlib
import itertools
import math
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from onblocks.llm import queries
from onblocks.llm.suffix_dedup import (
    deduplicated_bytes,
    deduplicated_text,
    mark_duplicate_spans,
)
from onblocks.llm.suffix_sort import sort_suffixes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def brute_force_dedup(rows, min_bytes=50):
    """Yield each row's document ID, removed spans and remaining bytes."""
    ranked = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {
        data[offset : offset + min_bytes]: rank
        for rank, data in sorted(ranked)[::-1]
        for offset in range(len(data) - min_bytes + 1)
    }
    for (doc_id, _), (rank, data) in zip(rows, ranked):
        keep_mask = bytearray([1] * len(data))
        for offset in range(len(data) - min_bytes + 1):
            if min_rank_by_window[data[offset : offset + min_bytes]] < rank:
                keep_mask[offset : offset + min_bytes] = bytes(min_bytes)
        yield doc_id, [run.span() for run in re.finditer(b"\0+", keep_mask)], bytes(
            itertools.compress(data, keep_mask)
        )


def run_suffix_dedup(spark, rows, **options):
    result = (
        mark_duplicate_spans(make_documents_df(spark, rows), **options)
        .select("doc_id", "repeats", deduplicated_bytes())
        .collect()
    )
    return sort_rows(
        (doc_id, [tuple(span) for span in spans], bytes(remaining_bytes))
        for doc_id, spans, remaining_bytes in result
    )


@pytest.mark.parametrize(("depth", "shallow"), [(50, 16), (16, 16), (17, 8), (64, 24)])
def test_deep_shallow_sort_matches_naive_sort(depth, shallow):
    rng = random.Random(depth)
    phrases = [
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 70))) for _ in range(6)
    ]
    data = b"".join(rng.choices(phrases, k=150)) + b"a" * 300
    starts = np.arange(len(data) - depth + 1)
    suffixes, group_offsets = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depth, shallow
    )
    expected = sorted(data[offset : offset + depth] for offset in starts)
    assert sorted(suffixes) == starts.tolist()
    assert [data[offset : offset + depth] for offset in suffixes] == expected
    assert np.diff(group_offsets).tolist() == [
        len(list(group)) for _, group in itertools.groupby(expected)
    ]


def test_edge_case_rows_and_min_length_boundary(spark):
    min_passage = "".join(f"{n:02}" for n in range(25))
    long_text = generate_text(1, 30_000)
    texts = [
        f"<{min_passage}>",
        f"[{min_passage}]",
        f"({min_passage[:49]})",
        min_passage[:25],
        min_passage[25:],
        min_passage * 2,
        min_passage,
        generate_text(9, 30) * 2,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 9),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, min_passage + "!"),
        (None, min_passage),
        (None, generate_text(8, 40)),
        (99, texts[7]),
    ]
    result = run_suffix_dedup(spark, rows)
    assert [spans for _, spans, _ in result[3:10]] == [
        [(1, 51)],
        [],
        [],
        [],
        [(0, 100)],
        [(0, 50)],
        [],
    ]
    assert result == sort_rows(brute_force_dedup(rows))


@pytest.mark.parametrize(("min_bytes", "hot_texts"), [(50, 10_000), (50, 3), (17, 20)])
def test_shared_passages_match_brute_force(spark, min_bytes, hot_texts):
    rng = random.Random(5)
    passages = [generate_text(seed, rng.randint(3, 40)) for seed in range(25)] + [
        "la " * 60,
        "é" * 70,
    ]
    texts = [
        " ".join(
            rng.choice([rng.choice(passages), generate_text(rng.random(), 9)])
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(300)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 400), texts + [texts[0]] * 100))
    result = run_suffix_dedup(
        spark, rows, min_bytes=min_bytes, hot_texts=hot_texts, pack_bytes=8000
    )
    assert result == sort_rows(brute_force_dedup(rows, min_bytes))


def test_partially_removed_multibyte_character_is_dropped_from_text(spark):
    # The two accented characters share the same leading UTF-8 byte.
    marked_df = mark_duplicate_spans(
        make_documents_df(spark, [(1, "x" * 60 + "é"), (2, "a " + "x" * 60 + "è b")])
    )
    assert collect_sorted_rows(
        marked_df.where("doc_id = 2"), deduplicated_bytes(), deduplicated_text()
    ) == [(b"a \xa8 b", "a  b")]


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, remaining_bytes) in zip(
            rows, brute_force_dedup(rows)
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_texts(spark, rows):
    assert run_suffix_dedup(spark, rows) == [(doc_id, [], b"") for doc_id, _ in rows]

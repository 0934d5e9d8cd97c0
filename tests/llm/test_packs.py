from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from onblocks.llm import packs
from onblocks.llm.arrays import hash_words, count_values
from onblocks.llm.corpus import text_bytes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
)


@pytest.mark.parametrize(("fan_out", "hops"), [(2**14, 1), (8, 2), (4, 3)])
def test_totals_are_exact_at_any_aggregation_depth(spark, monkeypatch, fan_out, hops):
    def count_words(pack):
        return count_values(hash_words(pack.texts)[0])

    def build_totals_table(pack, totals):
        return pa.table({"word": count_words(pack)[0].view("i8"), "total": totals})

    monkeypatch.setattr(packs, "FAN_OUT", fan_out)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"everywhere {generate_text(seed, 30)}" for seed in range(250)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", text_bytes().alias("text")
    )
    corpus = packs.PackedCorpus(docs_df, pack_bytes=1000)
    counts_by_level = corpus.tallies(count_words)
    totals_df = corpus.map_with_totals(
        counts_by_level, build_totals_table, "word long, total long"
    ).distinct()

    expected = Counter(
        word for text in texts for word in (text or "").encode().lower().split()
    )
    assert sorted(total for _, total in collect_sorted_rows(totals_df)) == sorted(
        expected.values()
    )
    assert len(counts_by_level) == hops
    assert (
        counts_by_level[-1].groupBy("hash_range").count().agg(F.max("count")).first()[0]
        <= fan_out
    )

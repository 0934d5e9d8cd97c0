import pytest

import corpus_pipeline
from onblocks.llm.bpe import decode_tokens
from onblocks.llm.corpus import DOCUMENT_COLUMNS, resolve_tokenizer_path
from onblocks.llm.queries import RANK_FILE
from onblocks.workspace import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    collect_sorted_rows,
)


def write_data_folder(spark, folder, rows, positive_ids):
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels_df = create_local_df(
        spark, [(doc_id, 1) for doc_id in positive_ids], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 100 + doc_id % 150) for doc_id in range(400)}
    passage = generate_text(999, 55)
    texts |= {
        10: f"{texts[10]} {passage}",
        11: f"{texts[11]}\n{passage}",
        20: texts[1],
        21: apply_random_edits(texts[1], 1, 1),
    }
    # Deliberately corrupt these documents to simulate low-quality text.
    texts |= {doc_id: texts[doc_id].replace(" ", "### ") for doc_id in range(40, 90)}
    rows = [
        (doc_id, text, "small" if doc_id < 152 else "hot")
        for doc_id, text in texts.items()
    ]
    folder = write_data_folder(spark, tmp_path, rows, [*range(40), *range(90, 400, 2)])

    result = dict(
        collect_sorted_rows(
            decode_tokens(
                corpus_pipeline.run(spark, folder), resolve_tokenizer_path(RANK_FILE)
            )
        )
    )
    assert set(range(152)) - set(result) == {20, 21, *range(40, 90)}
    assert 168 <= sum(doc_id >= 152 for doc_id in result) <= 180
    assert result.pop(11).decode() == texts[11].removesuffix(passage)
    assert all(decoded.decode() == texts[doc_id] for doc_id, decoded in result.items())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]),
        (None, "no id"),
        (3, "x"),
    ]
    result_df = stage(
        spark,
        make_documents_df(spark, rows),
        write_data_folder(spark, tmp_path, [], []),
    )
    n_dropped = 2 if name == "ngram_jaccard_join" else 0
    assert len(result_df.collect()) == len(rows) - n_dropped
    if name != "bpe_encoding":
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        assert set(collect_sorted_rows(result_df, "doc_id", "text")) <= set(rows)


def test_drops_documents_left_empty_by_passage_deduplication(spark):
    passage = generate_text(1, 30)
    docs_df = make_documents_df(
        spark, [(1, f"{passage} first"), (2, passage), (3, f"é{passage}")]
    )
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (1, f"{passage} first", len(passage) + 6),
        (3, "é", 1),
    ]


def test_mixture_order_survives_parquet_round_trip(spark, settings, tmp_path):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, doc_id), f"source{doc_id % 3}")
            for doc_id in range(120)
        ],
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = corpus_pipeline.mix_sources(spark, docs_df, "")
        mixed_df.write.parquet(f"{tmp_path}/mixed")
    assert len(list(tmp_path.glob("mixed/*.parquet"))) > 1
    tokens_df = corpus_pipeline.tokenize(
        spark, spark.read.parquet(f"{tmp_path}/mixed"), ""
    )
    assert collect_sorted_rows(tokens_df, "position", "doc_id") == list(
        enumerate(row.doc_id for row in mixed_df.collect())
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).count()
        == 0
    )

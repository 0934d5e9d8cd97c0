from onblocks.llm.__main__ import main


def test_writes_result_and_fails_on_existing_output_or_missing_table(
    spark, sample_dir, tmp_path
):
    output_path = str(tmp_path / "texts")
    assert [main(["page_texts", sample_dir, output_path]) for _ in range(2)] == [0, 1]
    assert spark.read.parquet(output_path).columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]
    assert main(["page_texts", str(tmp_path), str(tmp_path / "other")]) == 1

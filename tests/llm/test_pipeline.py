"""End-to-end tests of the five pipeline stages on synthetic documents. The secret token is a dummy value."""

import pandas as pd
import pytest

import corpus_pipeline
from tabscore.llm.stages import run_stages
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, count_ids, random_text

BENCHMARK_ITEM = random_text("benchmark", 30)
SYNTHETIC_DOCUMENTS = [
    *[
        (100 + i, random_text(100 + i, 80, language), language)
        for i, language in enumerate(["aa", "bb"] * 10)
    ],
    (200, random_text(200, 3_000), "aa"),
    (201, random_text(200, 3_000).upper() + " kati", "aa"),
    (202, f"{random_text(202)} {BENCHMARK_ITEM} {random_text(203)}", "aa"),
    (203, f'{random_text(204)} token = "{"0123456789abcdef" * 2}"', "aa"),
    (204, random_text(205, language="cc"), None),
]


def write_tables(spark, data_dir, rows):
    make_documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    pd.DataFrame({"item_id": [1], "text": [BENCHMARK_ITEM]}).to_parquet(
        data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    data_dir = write_tables(spark, tmp_path, EDGE_CASE_ROWS + SYNTHETIC_DOCUMENTS)
    output_dir = tmp_path / "out"
    pieces = corpus_pipeline.run(spark, data_dir, str(output_dir))
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    tables += [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    affected_ids = [
        count_ids(before.exceptAll(after).collect())
        for before, after in zip(tables, tables[1:])
    ]
    assert affected_ids == [[204, 3, 4, 5, 6, 8, 9, None], [1, 2, 201], [202], [203]]
    assert tables[-1].where("doc_id = 203").first().text.endswith('token = "<SECRET>"')
    assert count_ids(pieces.where("start = 0").collect()) == count_ids(
        tables[-1].collect()
    )

    def fail_if_called(*args):
        pytest.fail("A finished stage ran again.")

    failing_stages = [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES]
    assert (
        run_stages(
            spark, data_dir, failing_stages, str(output_dir), resume=True
        ).count()
        == pieces.count()
    )
    pd.DataFrame({"item_id": [1], "text": ["changed"]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    with pytest.raises(pytest.fail.Exception):
        run_stages(spark, data_dir, failing_stages, str(output_dir), resume=True)


def test_downstream_stages_handle_edge_case_rows(
    spark, tmp_path, odd_docs, tokenizer_dir
):
    data_dir = write_tables(spark, tmp_path, [])
    deduplicated, decontaminated, redacted, pieces = (
        stage(spark, odd_docs, data_dir) for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert count_ids(deduplicated.where("doc_id BETWEEN 1 AND 5").collect()) == [1, 3]
    for stage_output in decontaminated, redacted, pieces.where("start = 0"):
        assert count_ids(stage_output.collect()) == count_ids(EDGE_CASE_ROWS)


def test_empty_input_returns_no_pieces(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []

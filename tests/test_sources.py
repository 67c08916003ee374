"""Tests for CSV readers and for writers that are safe to rerun or interrupt."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tabscore import cli, storage
from tabscore.plans import deliveries, scores, screening
from tabscore.sources.csv_lines import read_lines
from tabscore.sources.sinks import read_predictions, write_predictions
from tabscore.sources.snapshots import SnapshotTable
from tabscore.sources.tables import read_csv, read_table
from tests.awkward_tables import SCORING_LINES, TRAINING_LINES, write_rows
from tests.support import read_csv_parts


def test_reads_csv_with_declared_or_inferred_schema(spark, tmp_path):
    (tmp_path / "passengers_train.csv").write_text("\r\n".join(TRAINING_LINES[:3]))
    assert list(
        map(tuple, read_table(spark, str(tmp_path), "passengers_train").collect())
    ) == [
        (3, 1, 2, 'Doe, Mrs. A "Ann"', "female", 30.5, 1, 0, "T 1", 7.25, None, "S"),
        (900, 0, 3, "Roe, Mr. B", "male", None, 0, 0, "X\\", 8.0, None, None),
    ]
    inferred = dict(read_csv(spark, str(tmp_path)).dtypes)
    assert (inferred["PassengerId"], inferred["Age"], inferred["Name"]) == (
        "int",
        "double",
        "string",
    )
    with pytest.raises(FileNotFoundError, match="passengers_test"):
        read_table(spark, str(tmp_path), "passengers_test")


def test_read_csv_matches_columns_by_name_and_raises_on_header_mismatch(
    spark, tmp_path
):
    schema = "case_id int, age double, fare double"
    (tmp_path / "a.csv").write_text("Fare,Note,CaseId,AGE\n250.5,x,1,22\n")
    assert read_csv(spark, str(tmp_path), schema).collect() == [(1, 22.0, 250.5)]
    with pytest.raises(ValueError, match="cabin"):
        read_csv(spark, str(tmp_path), f"{schema}, cabin string")
    (tmp_path / "b.csv").write_text("Age,Note,CaseId,Fare\n22,x,2,250.5\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_folder_ingestion_uses_per_file_headers(spark, tmp_path):
    # The passengers and malformed records are synthetic.
    files = {
        "plain.csv": TRAINING_LINES[:2],
        "moved.csv": [
            'Fare,"PassengerId",Pclass,Name,Sex,Note,SibSp,Parch,Ticket,Age,Cabin,Embarked',
            "250.5,7,1,N,male,x,0,0,T,22,,S",
            "1,,1,N,male,x,0,0,T,22,,S",
            "",
            "1,8,1",
        ],
        "headless.csv": TRAINING_LINES[1:3],
        "twice.csv": [TRAINING_LINES[0] + ",Age"],
    }
    (tmp_path / "inbox").mkdir()
    for name, lines in files.items():
        (tmp_path / "inbox" / name).write_text("\n".join(lines) + "\n")
    cli.main(
        [
            "csv_folder_intake",
            "--data",
            str(tmp_path / "inbox"),
            "--output",
            str(tmp_path),
        ]
    )
    rows = {
        row[:2]: row for row in spark.read.parquet(str(tmp_path / "result")).collect()
    }
    assert {key: row.reason for key, row in rows.items()} == {
        ("plain.csv", 2): None,
        **{
            ("moved.csv", i): reason
            for i, reason in enumerate([None, "missing_id", "blank", "field_count"], 2)
        },
        **dict.fromkeys(
            [("headless.csv", 1), ("headless.csv", 2), ("twice.csv", 1)], "header"
        ),
    }
    assert rows["moved.csv", 2][3:] == (
        7,
        None,
        1,
        "N",
        "male",
        22.0,
        0,
        0,
        "T",
        250.5,
        None,
        "S",
    )
    assert set(rows["moved.csv", 3][3:]) == {None} and "1,8,1" in set(
        pd.read_parquet(tmp_path / "quarantine").line
    )


def test_cli_scans_delivered_files(spark, tmp_path):
    (tmp_path / "train_1.csv").write_text("\n".join(TRAINING_LINES), encoding="utf-8")
    cli.main(
        [
            "csv_scan",
            "--table",
            f"deliveries={tmp_path}/*.csv",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "out" / "result").passenger_id) == [
        3,
        900,
        900,
        901,
        2**63 - 1,
    ]


def test_read_lines_assigns_line_numbers_per_file(
    spark, tmp_path, configure, spread_out
):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    files = {"train_1.csv": TRAINING_LINES, "test_1.csv": SCORING_LINES}
    for name, content in files.items():
        (tmp_path / name).write_text("\r\n".join(content), encoding="utf-8")
    lines_pdf = read_lines(spark, str(tmp_path)).toPandas().sort_values("line_id")
    assert lines_pdf.line_id.is_unique
    for name, content in files.items():
        file_pdf = lines_pdf[lines_pdf.file_name == name]
        assert list(zip(file_pdf.line_no, file_pdf.line, strict=True)) == list(
            enumerate(content, start=1)
        )


def test_write_predictions_sorts_by_id_and_overwrites_previous_output(
    spark, tmp_path, spread_out, configure
):
    (tmp_path / "notes.txt").write_text("not ours")
    for num_rows in (900, 500):
        df = spark.range(num_rows).selectExpr(
            "id * 7919 % 1009 - 20 AS id", "id % 2 = 0 AS predicted"
        )
        write_predictions(df, str(tmp_path), "id", "predicted")
    written_pdf = read_csv_parts(tmp_path / "predictions")
    assert (
        len(list(tmp_path.glob("predictions/*.csv"))) > 1
        and (tmp_path / "notes.txt").exists()
    )
    assert len(written_pdf) == 500 and written_pdf.PassengerId.is_monotonic_increasing
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    reloaded_pdf = read_predictions(spark, str(tmp_path)).orderBy("position").toPandas()
    assert (
        list(reloaded_pdf.passenger_id) == list(written_pdf.PassengerId)
        and reloaded_pdf.position.max() == 500
    )


def test_write_predictions_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    existing_file = tmp_path / "predictions" / "precious.csv"
    existing_file.parent.mkdir()
    existing_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        write_predictions(
            spark.range(3).withColumn("predicted", lit(1)),
            str(tmp_path),
            "id",
            "predicted",
        )
    assert existing_file.read_text() == "keep me"


def test_reports_and_rankings_are_written_as_sorted_text_files(
    spark, small_data, tmp_path
):
    lines_df = (
        scores.ks_report(spark, small_data, str(tmp_path))
        .where("model_name = 'forest'")
        .orderBy("line_no")
    )
    (report_path,) = tmp_path.glob("ks_reports/report=forest.tsv/*.txt")
    assert report_path.read_text().splitlines() == [
        row.line for row in lines_df.collect()
    ]
    rank_pdf = screening.feature_ranking_report(
        spark, small_data, str(tmp_path)
    ).toPandas()
    written_pdf = read_csv_parts(tmp_path / "one_hot_by_ks")
    assert list(written_pdf.columns) == ["feature", "iv", "ks"]
    assert list(written_pdf.feature) == list(
        rank_pdf[rank_pdf.feature_set == "one_hot"].sort_values("ks_rank").feature
    )
    assert "[1.00,1.00]" in set(pd.read_parquet(tmp_path / "bin_detail").interval)


def test_empty_score_log_produces_empty_report(spark, tmp_path):
    write_rows(tmp_path / "score_log.parquet", "score_log", [])
    assert scores.ks_report(spark, str(tmp_path)).collect() == []


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id", span=10)
    table.write(
        spark.range(50).selectExpr("id", "CAST(NULL AS int) AS day", "'kept' AS action")
    )
    for ids_expr in ("array(12, 99)", "array(13)", "CAST(array() AS array<int>)"):
        table.merge(
            spark.sql(
                f"SELECT CAST(col AS long) AS id, 1 AS day FROM explode({ids_expr})"
            ),
            ["day"],
        )
    written_buckets = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("v[234]/bucket=*")
    )
    assert written_buckets == ["v2/bucket=1", "v2/bucket=9", "v3/bucket=1"]
    assert dict(table.read().groupBy("action").count().collect()) == {
        "kept": 48,
        "updated": 2,
        "inserted": 1,
    }


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

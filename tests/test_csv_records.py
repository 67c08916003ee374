"""Tests for multiline CSV parsing, using Python's csv module as the reference. All records are synthetic."""

import csv
from random import Random

import pytest
from pyspark.errors import PySparkException

from tabscore.plans import deliveries
from tabscore.sources.csv_records import read_records

SCHEMA = "row_id long, note string, size double"


@pytest.mark.parametrize(
    ("ending", "quoting"), [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]
)
def test_multi_partition_read_matches_sequential_read(
    spark, tmp_path, configure, ending, quoting
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    )
    rng, path = Random(0), tmp_path / "notes.csv"
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        "\\",
        " ",
        "é",
        "word",
        '\n7,"x",1\n',
    ]
    notes = [
        "".join(rng.choices(tokens, k=1500 if row_id == 99 else rng.randrange(8)))
        for row_id in range(400)
    ]
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=ending, quoting=quoting)
        writer.writerows([["Size", "two\nlines", "Note", "RowId"], []])
        writer.writerows(
            [row_id * 1e-7 or "", "x", note, row_id]
            for row_id, note in enumerate(notes)
        )
        file.write(',,"no line end",400')
    expected, line_no = [], 1
    with path.open(newline="\n", encoding="utf-8-sig") as file:
        for fields in (reader := csv.reader(file)):
            if fields and line_no > 1:
                size, _, note, row_id = fields
                expected.append(
                    (
                        len(expected) + 1,
                        line_no,
                        int(row_id),
                        note or None,
                        float(size) if size else None,
                    )
                )
            line_no = reader.line_num + 1
    assert (
        spark.read.text(str(path)).rdd.getNumPartitions() > 10 and len(expected) == 401
    )
    actual = deliveries.csv_multiline_scan(
        spark, str(path), str(tmp_path / "out"), SCHEMA
    )
    assert sorted(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize(
    ("record", "message"),
    [
        ('2,"open,1', "ends inside"),
        ('2,a"b"c,1', "4 is malformed"),
        ("2,a", "4 is malformed"),
        ("2,a,x", "unreadable"),
    ],
)
def test_malformed_record_raises(spark, tmp_path, record, message):
    (tmp_path / "bad.csv").write_text(f'row_id,note,size\n1,"a\nb",1\n{record}\n')
    with pytest.raises((ValueError, PySparkException), match=message):
        read_records(spark, str(tmp_path / "bad.csv"), SCHEMA).collect()


def test_header_only_file_returns_no_records(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("row_id,note,size\n")
    assert read_records(spark, str(tmp_path / "empty.csv"), SCHEMA).collect() == []

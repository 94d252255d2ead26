"""Labelled CSV corpora: what a load accepts, drops and refuses.

The records are made up for these tests.
"""

import csv

import pytest

from corpusflow.operators.ingest import ValidationError, load_csv_corpus, load_labelled_csv
from corpusflow.plans import train_cli
from corpusflow.sources.csv_files import PLACE, csv_scan, read_csv, write_csv


@pytest.fixture
def load(spark, tmp_path):
    """Write rows (header first) as a CSV file and load it as ``(text, label)`` pairs."""
    def run(*rows):
        path = tmp_path / "corpus.csv"
        with path.open("w", newline="", encoding="utf-8") as out:
            csv.writer(out).writerows(rows)
        return [(r.medical_abstract, r.condition_label) for r in load_labelled_csv(spark, str(path)).collect()]
    return run


def test_columns_are_found_by_name_in_any_order(load):
    rows = load(["site", "condition_label", "medical_abstract"],
                ["b7", "2", "Serial films, unchanged"], ["b9", "0", "Uptake \"cold\" at the isthmus\nrepeat in May"])
    assert sorted(rows) == [("Serial films, unchanged", 2), ("Uptake \"cold\" at the isthmus\nrepeat in May", 0)]


@pytest.mark.parametrize("header", [["medical_abstract"], ["MEDICAL_ABSTRACT", "condition_label"], ["abstract", "class"]])
def test_a_required_column_is_missing(load, header):
    with pytest.raises(ValidationError, match="missing required columns"):
        load(header, ["x"] * len(header))


@pytest.mark.parametrize("label", ["3", "-1", "benign", "7.5"])
def test_one_unknown_label_refuses_the_whole_file(load, label):
    with pytest.raises(ValidationError, match="Unexpected label values"):
        load(["medical_abstract", "condition_label"], ["kept otherwise", "1"], ["wrong", label])


def test_records_with_a_missing_field_are_dropped_and_decimals_truncated(load):
    rows = load(["medical_abstract", "condition_label"],
                ["", "1"], ["null", "0"], ["no class given", ""], ["truncated", "2.7"], [" \t ", "0"])
    assert sorted(rows) == [("", 0), ("truncated", 2)]


def test_empty_corpus_and_absent_path(load, spark, tmp_path):
    assert load(["medical_abstract", "condition_label"]) == []
    with pytest.raises(FileNotFoundError):
        load_labelled_csv(spark, str(tmp_path / "nothing.csv"))


def test_a_corpus_in_parts_replaces_the_raw_table_in_file_order(spark, tmp_path):
    texts = [f"finding {i}\nline \\ two, \"quoted\" " for i in range(40)]
    rows = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "n int, medical_abstract string, condition_label int")
    source, table = str(tmp_path / "notes.csv"), str(tmp_path / "raw")
    write_csv(rows.repartitionByRange(4, "n").sortWithinPartitions("n").drop("n"), source)
    for _ in range(2):
        found = load_csv_corpus(spark, source, table).orderBy("id").collect()
        assert [(r.id, r.original_text, r.label_raw) for r in found] == [(i + 1, t.strip(), i % 3) for i, t in enumerate(texts)]
    assert {r.source_file for r in found} == {"notes.csv"}

    bad = tmp_path / "bad.csv"
    bad.write_text("medical_abstract,condition_label\nfine,1\nwrong,8\n")
    with pytest.raises(ValidationError):
        load_csv_corpus(spark, str(bad), table)
    assert spark.read.parquet(table).count() == len(texts)


def test_the_training_command_takes_a_csv_file(spark, tmp_path, small_dir):
    source = tmp_path / "train.csv"
    words = ["thyroid nodule", "colon polyp", "lung opacity"]
    source.write_text("medical_abstract,condition_label\n" + "".join(f"{words[i % 3]} {i},{i % 3}\n" for i in range(60)))
    args = train_cli.parse_args(["--tables", small_dir, "--out", str(tmp_path / "out"), "--csv", str(source), "--model", "naive_bayes"])
    found = {r.split: r.rows for r in train_cli.run(spark, args).collect()}
    assert sum(found.values()) == 60


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_many_tasks_read_one_quoted_file_like_one_task(spark, tmp_path, newline):
    """Fields with line breaks, quotes and commas, one of them longer than several blocks."""
    texts = [f"finding {i}, \"stable\"{chr(10) * (i % 4)}end" for i in range(300)]
    texts[20], texts[150] = "\n".join(["a line of a very long note"] * 400), "\n\n\n"
    path = tmp_path / "big.csv"
    with path.open("w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=newline).writerows([["text", "n"], *[[t, i] for i, t in enumerate(texts)]])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = csv_scan(spark, str(path))
        rows = [(r.text, r.n) for r in found.orderBy(*PLACE).collect()]
        blocks = found.select("__block").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [(t, str(i)) for i, t in enumerate(texts)] == [tuple(r) for r in read_csv(spark, str(path)).collect()]
    assert blocks > 10

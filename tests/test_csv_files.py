"""CSV input, on small files made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from driftwatch.sources.csv_files import read_csv_table
from driftwatch.sources.tables import SCHEMAS

COLUMNS = SCHEMAS["churn_records"].names


def _write(path, columns, rows, ending="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=ending)
        writer.writerow(columns)
        writer.writerows([[row.get(c, "") for c in columns] for row in rows])


def test_texts_survive_and_missing_values_are_null(spark, tmp_path):
    notes = [' padded ', 'a "quoted", word', 'back\\slash\\', 'two\nlines\r\nthree', 'é', ' NA', 'na', 'NA', 'null', '']
    rows = [{"customerID": str(i), "tenure": i, "MonthlyCharges": "NaN" if i else 1.25, "notes": n}
            for i, n in enumerate(notes)]
    _write(tmp_path / "a.csv", COLUMNS, rows[:5])
    _write(tmp_path / "b.csv", COLUMNS[::-1] + ["extra"], rows[5:], ending="\r\n")
    table = read_csv_table(spark, str(tmp_path), "churn_records")
    assert table.schema == SCHEMAS["churn_records"]
    found = sorted(table.collect(), key=lambda r: r["tenure"])
    assert [r["notes"] for r in found] == notes[:7] + [None] * 3
    assert [r["customerID"] for r in found] == [str(i) for i in range(10)]
    assert [r["MonthlyCharges"] for r in found] == [1.25] + [None] * 9


def test_a_missing_column_is_an_error(spark, tmp_path):
    _write(tmp_path / "a.csv", COLUMNS, [{"customerID": "1"}])
    _write(tmp_path / "b.csv", COLUMNS[1:], [{"gender": "Male"}])
    with pytest.raises(ValueError, match="customerID"):
        read_csv_table(spark, str(tmp_path), "churn_records")


def test_many_tasks_read_one_file_with_line_breaks_inside_quotes(spark, tmp_path):
    rng = random.Random(6)
    pieces = ["\n", "\r\n", '"', ",", "word", '\n"\n', " ", "é"]
    rows = [{"customerID": f"c{i}", "tenure": i, "notes": "x" + "".join(rng.choices(pieces, k=rng.choice([0, 3, 40, 900]))) + "x"}
            for i in range(400)]
    _write(tmp_path / "big.csv", COLUMNS, rows)
    # About a hundred parts; the longest texts reach over several of them.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str((tmp_path / "big.csv").stat().st_size // 100))
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
        found = read_csv_table(spark, str(tmp_path), "churn_records").select("customerID", "tenure", "notes").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in found) == sorted((r["customerID"], r["tenure"], r["notes"]) for r in rows)


def test_a_folder_without_records_is_an_empty_table(spark, tmp_path):
    _write(tmp_path / "a.csv", COLUMNS, [])
    (tmp_path / "b.csv").write_text("")
    assert read_csv_table(spark, str(tmp_path), "churn_records").count() == 0

"""The CSV reader numbers lines per file correctly when files are split across tasks."""

from __future__ import annotations

import os

from starmart.defaults import CSV_HEADER
from starmart.sources.csv import read_application_csv


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(";".join(CSV_HEADER) + "\n")
        for line in lines:
            fh.write(line + "\n")


def test_line_numbers_across_many_splits(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    # Made-up lines of varying length; the email encodes the expected line number.
    files = {"2020/01/a.csv": 400, "2020/02/b.csv": 3, "2021/07/c.csv": 250}
    for name, n in files.items():
        _write(os.path.join(inbox, name), [
            f'"F{i}";"{"x" * (i % 37)}";"{name}#{i}@example.com";"2020-01-01";"USA";"{i % 9}";'
            f'"Junior";"Go";"7";"8"' for i in range(1, n + 1)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_open = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_application_csv(spark, inbox, inbox_root=inbox)
        splits = spark.read.option("recursiveFileLookup", True).text(inbox).select("_metadata.file_block_start")
        assert splits.distinct().count() > 10
        rows = df.select("source_file", "line_no", "email").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_open)
    assert len(rows) == sum(files.values())
    for r in rows:
        assert r["email"] == f"{r['source_file']}#{r['line_no']}@example.com"


def test_columns_in_any_order_and_extra_columns_dropped(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    header = ["Extra", *reversed(CSV_HEADER)]
    path = os.path.join(inbox, "x.csv")
    os.makedirs(inbox, exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(";".join(header) + "\n")
        fh.write('"e";"10";"9";"Go";"Lead";"3";"brasil";"2021-01-01";"a@b.org";"Ruiz";"Ana"\n')
        fh.write(';"";;"Go";"Lead";"3";"uk";"2021-01-02";"c@d.org";"";"Bo"\n')
    rows = read_application_csv(spark, inbox, inbox_root=inbox).orderBy("line_no").collect()
    assert "extra" not in rows[0].asDict()
    assert (rows[0]["first_name"], rows[0]["technical_interview_score"], rows[0]["country"]) == ("Ana", "10", "brasil")
    assert rows[1]["technical_interview_score"] is None and rows[1]["last_name"] is None
    assert rows[1]["code_challenge_score"] is None

"""Every file's own header decides where its values go. All lines are made up for the test."""

from __future__ import annotations

import os

import pytest

from starmart.defaults import CSV_HEADER
from starmart.operators import analytics
from starmart.plans.load import load_csv_folder, load_lines
from starmart.plans.mart import MartStore
from starmart.sources.csv import read_application_csv
from starmart.streaming.intake import stream_csv_inbox_to_mart

LINE = dict(zip(CSV_HEADER, ["Ana", "Ruiz", "ana@x.org", "2022-12-30", "usa", "2", "Junior", "Go", "7", "8"]))


def deliver(folder: str, name: str, header: list[str], *lines: dict, end: str = "", at: int = 1_700_000_000) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(";".join(header) + "\n")
        for line in lines:
            file.write(";".join(f'"{line.get(h.strip(), "?")}"' for h in header) + end + "\n")
    os.utime(path, (at, at))


def test_column_order_differs_between_files(spark, scratch):
    deliver(scratch, "a.csv", list(CSV_HEADER), LINE)
    deliver(scratch, "deep/er/B.CSV", ["Extra", *reversed(CSV_HEADER)], LINE | {"Email": "bo@x.org"}, LINE)
    rows = read_application_csv(spark, scratch, inbox_root=scratch, arrival=True).orderBy("source_file", "line_no").collect()
    assert [(r.source_file, r.line_no, r.email, r.country, r.yoe) for r in rows] == [
        ("a.csv", 1, "ana@x.org", "usa", "2"), ("deep/er/B.CSV", 1, "bo@x.org", "usa", "2"),
        ("deep/er/B.CSV", 2, "ana@x.org", "usa", "2")]
    assert str(rows[0].received_at) == "2023-11-14 22:13:20"


def test_missing_column_and_too_many_fields_fail(spark, scratch):
    deliver(f"{scratch}/a", "1.csv", list(CSV_HEADER), LINE)
    deliver(f"{scratch}/a", "2.csv", [h for h in CSV_HEADER if h != "Email"], LINE)
    with pytest.raises(Exception, match="required column email.*2.csv"):
        read_application_csv(spark, f"{scratch}/a").collect()
    deliver(f"{scratch}/b", "1.csv", list(CSV_HEADER), LINE, end=';"more"')
    with pytest.raises(Exception, match="more fields than its header"):
        read_application_csv(spark, f"{scratch}/b").collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_application_csv(spark, f"{scratch}/none")


def test_folder_to_kpis_in_one_call(spark, scratch):
    deliver(f"{scratch}/in+box", "1.csv", list(CSV_HEADER), LINE, LINE | {"Last Name": "de\nla Cruz", "Interview": "x", "Technical Interview Score": "3"})
    deliver(f"{scratch}/in+box", "2.csv", list(reversed(CSV_HEADER)), LINE | {"Technology": "Rust"}, at=1_700_000_100)
    deliver(f"{scratch}/in+box", "3.csv", list(CSV_HEADER), LINE | {"Application Date": "2022-12-30 25:99"})
    store = MartStore(spark, f"{scratch}/mart")
    result = load_csv_folder(store, f"{scratch}/in+box")
    assert (result.facts_loaded, result.rejected_files) == (3, 1)
    kpis = analytics.hires_by_technology(store.mart()).orderBy("position").collect()
    assert [(r.technology, r.hires, r.total_candidates, r.hire_rate_pct) for r in kpis] == [("Go", 1, 2, 50.0), ("Rust", 1, 1, 100.0)]
    assert load_csv_folder(store, f"{scratch}/in+box").facts.agg({"fact_id": "min"}).first()[0] == 4


def test_two_inboxes_and_a_new_checkpoint_on_one_store(spark, scratch):
    deliver(f"{scratch}/in+box", "one/1.csv", list(CSV_HEADER), LINE)
    deliver(f"{scratch}/other", "two/1.csv", list(CSV_HEADER), LINE | {"Technology": "Zig"})
    store = MartStore(spark, f"{scratch}/mart")
    for inbox, work, facts in (("in+box", "w1", 1), ("other", "w2", 2), ("in+box", "w3", 2)):
        stream_csv_inbox_to_mart(spark, f"{scratch}/{inbox}", store, f"{scratch}/{work}")
        assert MartStore(spark, store.root).read("fact_hiring").count() == facts


def test_a_corrected_file_loads_once(spark, scratch):
    deliver(f"{scratch}/in", "1.csv", list(CSV_HEADER), LINE, LINE | {"Application Date": "soon"})
    deliver(f"{scratch}/in", "2.csv", list(CSV_HEADER), LINE)
    store = MartStore(spark, f"{scratch}/mart")

    def load() -> int:
        rows = read_application_csv(spark, f"{scratch}/in", inbox_root=f"{scratch}/in", arrival=True)
        return load_lines(store, rows, skip_seen_files=True, retry_rejected=True).facts_loaded

    assert load() == 1 and load() == 0
    deliver(f"{scratch}/in", "1.csv", list(CSV_HEADER), LINE, LINE)
    assert load() == 2 and load() == 0


def test_names_with_spaces_and_brackets_for_batch_and_stream(spark, scratch):
    inbox = f"{scratch}/in box+1"
    names = ["a b.csv", "c[1].csv", "é {x}/100%.csv"]
    for i, name in enumerate(names):
        deliver(inbox, name, list(CSV_HEADER), LINE | {"Last Name": "de\nla; Cruz"}, at=1_700_000_000 + i)
    rows = read_application_csv(spark, inbox, inbox_root=inbox, line_breaks=True).collect()
    assert sorted((r.source_file, r.last_name) for r in rows) == [(n, "de\nla; Cruz") for n in names]
    store = MartStore(spark, f"{scratch}/mart")
    assert stream_csv_inbox_to_mart(spark, inbox, store, f"{scratch}/work").count() == 3
    assert sorted(r.source_file for r in MartStore(spark, store.root).file_ledger().collect()) == names


def test_required_columns_far_to_the_right(spark, scratch):
    wide = [f"Note {i}" for i in range(59)]
    deliver(scratch, "wide.csv", [*wide, *CSV_HEADER], LINE)
    deliver(scratch, "narrow.csv", list(CSV_HEADER), LINE | {"Email": "b;o@x.org"})
    rows = read_application_csv(spark, scratch, inbox_root=scratch).collect()
    assert sorted((r.source_file, r.email, r.technical_interview_score) for r in rows) == [
        ("narrow.csv", "b;o@x.org", "8"), ("wide.csv", "ana@x.org", "8")]


@pytest.mark.parametrize("end", [";", ";;", ';""', ";;x"])
def test_every_extra_field_fails(spark, scratch, end):
    deliver(scratch, "1.csv", list(CSV_HEADER), LINE, end=end)
    deliver(scratch, "2.csv", ["More", *CSV_HEADER], LINE)
    with pytest.raises(Exception, match="more fields than its header.*1.csv"):
        read_application_csv(spark, scratch).collect()


def test_short_lines_end_in_nulls(spark, scratch):
    with open(f"{scratch}/1.csv", "w", encoding="utf-8") as file:
        file.write(";".join(CSV_HEADER) + "\nAna;Ruiz;ana@x.org\n")
    row, = read_application_csv(spark, scratch).collect()
    assert (row.email, row.country, row.line_no) == ("ana@x.org", None, 1)

"""Streaming delivered CSV files into the mart equals loading the same files in one go."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.defaults import CSV_HEADER
from starmart.plans.load import load_lines
from starmart.plans.mart import MartStore
from starmart.sources.csv import read_application_csv
from starmart.streaming.intake import stream_csv_inbox_to_mart

# Made-up application lines; the second file repeats an email in another case
# and carries an invalid date, so it is rejected whole.
FILES = {
    "2023/01/a.csv": ['"Ana";"Ruiz";"ana@x.org";"2022-12-30";"usa";"2";"Junior";"Go";"7";"8"',
                      '"Bo";"Li";"bo@x.org";"2022-12-31";"Brasil";"4";"Senior";"Rust";"9";"9"'],
    "2023/02/b.csv": ['"Cy";"Ng";"ANA@x.org";"2023-02-30";"uk";"1";"Lead";"Go";"7";"7"'],
    "2023/03/c.csv": ['"Di";"Oz";"di@x.org";"2023-03-01";"colombia";"11";"Lead";"Zig";"10";"7"',
                      '"Ana";"R";"ana@x.org";"2023-03-02";"ee.uu.";"2.9";"Junior";"Go";"3";"7"'],
}


def _deliver(inbox, name, lines, mtime):
    path = os.path.join(inbox, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(";".join(CSV_HEADER) + "\n" + "\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_csv_stream_across_restart_equals_one_load(spark, scratch):
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    names = sorted(FILES)
    _deliver(inbox, names[0], FILES[names[0]], 1_700_000_000)
    store = MartStore(spark, os.path.join(scratch, "mart"))
    store.create_tables()
    stream_csv_inbox_to_mart(spark, inbox, store, work)
    for k, name in enumerate(names[1:], start=1):
        _deliver(inbox, name, FILES[name], 1_700_000_000 + 1000 * k)
    streamed = stream_csv_inbox_to_mart(spark, inbox, MartStore(spark, store.root), work)

    rows = read_application_csv(spark, inbox, inbox_root=inbox)
    mtimes = spark.createDataFrame(
        [(n, 1_700_000_000 + 1000 * i) for i, n in enumerate(names)], "source_file string, t long")
    rows = rows.join(mtimes, "source_file").withColumn(
        "received_at", F.timestamp_seconds("t").cast("timestamp_ntz")).drop("t")
    one = MartStore(spark, os.path.join(scratch, "one"))
    one.create_tables()
    batch = load_lines(one, rows, skip_seen_files=True)
    # Fact, candidate and date ids follow arrival order for any batching; label ids are
    # numbered per batch that first sees a label, so they are compared through the labels.
    cols = ["fact_id", "candidate_id", "date_id", "yoe", "code_challenge_score", "hired"]
    assert streamed.count() == batch.facts_loaded == 4
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.facts.select(*cols).collect())

    def labelled(mart, facts):
        return sorted(facts.join(mart.read("dim_country"), "country_id")
                      .join(mart.read("dim_technology"), "technology_id")
                      .select("fact_id", "country", "technology").collect())

    assert labelled(MartStore(spark, store.root), streamed) == labelled(one, batch.facts)

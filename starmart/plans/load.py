"""Loading application lines into the mart: full loads, inbox ingests and rebuilds.

Every load follows the same steps:

1. clean the lines and decide per file whether it may load (a file with any
   invalid line loads nothing); record the verdicts of the attempt;
2. look the accepted lines' natural keys up in the stored dimensions;
3. append the keys whose lookup missed, ids above the recorded maximum;
4. complete the missed ids and append the facts, fact ids gap-free in load order;
5. commit, recording the new largest ids.

Steps 1-4 write only into the attempt's own folders, which stay invisible
until step 5, so a failure at any point leaves the mart as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.defaults import LOAD_ORDER
from starmart.operators.cleaning import clean_applications
from starmart.functions import date_key
from starmart.operators.dimensions import (
    build_candidate_dimension, build_date_dimension, build_label_dimension, calendar_rows,
    first_line_per_email, lookup_keys,
)
from starmart.operators.keys import label_ids, with_sequence_ids
from starmart.operators.validation import file_verdicts
from starmart.plans.mart import ID_TABLES, RESTATED, MartStore
from starmart.session import ensure_checkpoint_dir, staged
from starmart.sources.csv import read_application_csv
from starmart.sources.tables import FACT_HIRING_SCHEMA, FACT_ORIGIN_SCHEMA, LABEL_DIMENSIONS, MART_SCHEMAS, conform


@dataclass(frozen=True)
class LoadResult:
    """Outcome of one load: its number, the facts it appended and files it rejected."""

    load: int
    attempt: str
    facts_loaded: int
    rejected_files: int
    facts: DataFrame


_STORED_FACT_SCHEMA = T.StructType([*FACT_HIRING_SCHEMA, *FACT_ORIGIN_SCHEMA])


def _fact_rows(keyed: DataFrame, start: int) -> DataFrame:
    stored = [name for name in FACT_HIRING_SCHEMA.names if name != "fact_id"]
    facts = with_sequence_ids(keyed.select(*LOAD_ORDER, *stored), list(LOAD_ORDER), "fact_id", start)
    return conform(facts, _STORED_FACT_SCHEMA)


def _new_max_ids(tops: dict[str, int], written: dict[str, DataFrame]) -> dict[str, int]:
    """Largest ids after a load: the old ones raised by the appended rows (one small job)."""
    keys = {name: key for name, key in ID_TABLES.items() if name in written}
    parts = [written[name].agg(F.max(key).cast("long").alias("top")).select(F.lit(name).alias("t"), "top")
             for name, key in keys.items()]
    out = dict(tops)
    if parts:
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        for r in u.collect():
            if r["top"] is not None:
                out[r["t"]] = max(out.get(r["t"], 0), int(r["top"]))
    return out


def only_new_texts(keyed: DataFrame) -> DataFrame:
    """Looked-up lines with natural keys and names only where the lookup missed; nothing else needs them again."""
    texts = {label: key for _, key, label in LABEL_DIMENSIONS} | dict.fromkeys(("email", "first_name", "last_name"), "candidate_id")
    return keyed.withColumns({text: F.when(F.col(key).isNull(), F.col(text)) for text, key in texts.items()})


def new_keys_of(keyed: DataFrame, tops: dict[str, int], label_order: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Dimension rows for the natural keys whose stored lookup missed, numbered above ``tops``.

    New labels are numbered in sorted order, or first by the smallest ``label_order`` of their lines.
    """
    out = {}
    for name, key, label in LABEL_DIMENSIONS:
        absent = keyed.where(F.col(key).isNull()).groupBy(label).agg(
            F.min(F.struct(*label_order, label)).alias("_first"))
        out[name] = label_ids(absent, label, key, tops[name] + 1, ["_first"])
    firsts = first_line_per_email(keyed.where(F.col("candidate_id").isNull()))
    out["dim_candidate"] = with_sequence_ids(firsts, ["pos"], "candidate_id", tops["dim_candidate"] + 1) \
        .select("candidate_id", "first_name", "last_name", "email")
    out["dim_date"] = calendar_rows(keyed.where(F.col("date_id").isNull()))
    return out


def fill_new_keys(keyed: DataFrame, appended: dict[str, DataFrame]) -> DataFrame:
    """Complete the missed ids of looked-up lines from the newly appended dimension rows.

    New labels are few and join by broadcast; only lines of new emails take part
    in the candidate join; a new date's id is its own yyyymmdd key.
    """
    out = keyed
    for name, key, label in LABEL_DIMENSIONS:
        new = appended[name].select(label, F.col(key).alias("_new_id"))
        out = (out.join(new, label, "left")
               .withColumn(key, F.coalesce(F.col(key), F.col("_new_id"))).drop("_new_id"))
    known = out.where(F.col("candidate_id").isNotNull())
    new_cands = appended["dim_candidate"].select("email", F.col("candidate_id").alias("_new_id"))
    fresh = (out.where(F.col("candidate_id").isNull()).join(new_cands, "email", "left")
             .withColumn("candidate_id", F.col("_new_id")).drop("_new_id"))
    out = known.unionByName(fresh)
    return out.withColumn("date_id", F.coalesce(F.col("date_id"), date_key("application_date")))


def _unseen(store: MartStore, rows: DataFrame, retry_rejected: bool) -> DataFrame:
    """The rows of files that no load has recorded, or with ``retry_rejected`` none has accepted."""
    seen = store.file_ledger()
    if seen is None:
        return rows
    if retry_rejected:
        seen = seen.where("accepted")
    return rows.join(seen.select("source_file"), "source_file", "left_anti")


def _stage(store: MartStore, load: int, attempt: str, rows: DataFrame, once: bool) -> tuple[DataFrame, int]:
    """Write the attempt's file verdicts; return the accepted lines and the number of rejected files.

    The lines are cleaned once and staged; verdicts and accepted lines are
    both derived from them, so no raw line is parsed twice. With ``once`` repeats of a line
    are dropped; only files that have some are shuffled for it.
    """
    lines = staged(clean_applications(rows).drop("yoe_band"), "cleaned_lines")
    verdicts = store.write("_files", load, attempt, file_verdicts(lines, with_rows=True))
    repeats = F.col("accepted") & (F.col("row_count") > F.col("lines"))
    rejected, repeated = verdicts.agg(F.count_if(~F.col("accepted")), F.count_if(repeats)).first()

    def lines_of(files: DataFrame) -> DataFrame:
        return lines.join(files.select("source_file"), "source_file", "left_semi")

    if not (once and repeated):
        return lines_of(verdicts.where("accepted")), rejected
    return lines_of(verdicts.where(F.col("accepted") & ~repeats)).unionByName(
        lines_of(verdicts.where(repeats)).dropDuplicates(["source_file", "line_no"])), rejected


def load_lines(store: MartStore, rows: DataFrame, skip_seen_files: bool = False,
               tag: str | None = None, label_order: Sequence[str] = (),
               retry_rejected: bool = False) -> LoadResult:
    """Load raw application lines into ``store`` (see the module steps).

    With ``skip_seen_files`` each file name loads at most once, now or in any
    later load, and each (source_file, line_no) once: the inbox ingest. With
    ``retry_rejected`` a file name that was rejected so far may come back corrected.
    Without it every accepted row loads, repeats included. With the columns
    ``label_order``, new labels get the ids they would get if those lines came one after the other.
    """
    ensure_checkpoint_dir(store.spark)
    load, attempt = store.begin()
    tops = store.max_ids()
    if skip_seen_files:
        rows = _unseen(store, rows, retry_rejected)
    lines, rejected = _stage(store, load, attempt, rows, skip_seen_files)
    keyed, appended = _with_keys(store, load, attempt, lines, tops, label_order)
    # Numbering samples its input first, so it comes before the joins that complete the ids.
    numbered = with_sequence_ids(keyed, list(LOAD_ORDER), "fact_id", tops["fact_hiring"] + 1)
    facts = conform(fill_new_keys(numbered, appended), _STORED_FACT_SCHEMA)
    appended["fact_hiring"] = store.write("fact_hiring", load, attempt, facts)
    n = appended["fact_hiring"].count()
    store.commit(load, attempt, "load", n, rejected, tag, _new_max_ids(tops, appended))
    return LoadResult(load, attempt, n, rejected, conform(appended["fact_hiring"], FACT_HIRING_SCHEMA))


def _with_keys(store: MartStore, load: int, attempt: str, lines: DataFrame, tops: dict[str, int],
               label_order: Sequence[str] = ()) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Accepted lines with their stored ids, and the dimension rows that the attempt has added for the others."""
    # Look the stored keys up first: a line whose lookup misses carries a new key, so
    # the dimensions are joined once and only the new keys are numbered and joined again.
    keyed = staged(only_new_texts(lookup_keys(lines, store.mart())), "looked_up_lines")
    additions = new_keys_of(keyed, tops, label_order)
    appended = {name: conform(store.write(name, load, attempt, conform(df, MART_SCHEMAS[name])),
                              MART_SCHEMAS[name])
                for name, df in additions.items()}
    return keyed, appended


def replace_restated_files(store: MartStore, rows: DataFrame) -> LoadResult:
    """Replace the facts of files that loaded before by those of their new versions in ``rows``.

    A line that is still there keeps its fact id and takes the new values, a line that is gone loses its
    fact, and a new line gets an id above all others. A version with an invalid line changes nothing, and
    files that never loaded are left to ``load_lines``. Only the facts of these files are written: readers
    skip the old ones from the commit on, which switches all files at once. Returns the files' facts.
    """
    ensure_checkpoint_dir(store.spark)
    load, attempt = store.begin()
    tops = store.max_ids()
    held = store.facts_with_origin().where("source_file is not null")
    loaded = staged(held.select("source_file").distinct(), "loaded_files")
    lines, rejected = _stage(store, load, attempt, rows.join(loaded, "source_file", "left_semi"), True)
    keyed, appended = _with_keys(store, load, attempt, lines, tops)
    ids = held.groupBy("source_file", "line_no").agg(F.min("fact_id").alias("fact_id"))
    known = staged(fill_new_keys(keyed, appended).join(ids, ["source_file", "line_no"], "left"), "lines_with_fact_ids")
    facts = conform(known.where("fact_id is not null"), _STORED_FACT_SCHEMA).unionByName(
        _fact_rows(known.where("fact_id is null"), tops["fact_hiring"] + 1))
    appended["fact_hiring"] = store.write("fact_hiring", load, attempt, facts)
    store.write(RESTATED, load, attempt, known.select("source_file").distinct().withColumn("since", F.lit(load)))
    n = appended["fact_hiring"].count()
    store.commit(load, attempt, "restate", n, rejected, max_ids=_new_max_ids(tops, appended))
    return LoadResult(load, attempt, n, rejected, conform(appended["fact_hiring"], FACT_HIRING_SCHEMA))


def load_csv_folder(store: MartStore, folder: str) -> LoadResult:
    """Load all CSV files below ``folder`` into ``store``; a file's modification time is its arrival.

    Quoted values may hold line breaks. Each call appends all applications
    again; see ``load_lines`` for loading each file once.
    """
    rows = read_application_csv(store.spark, folder, inbox_root=folder, line_breaks=True, arrival=True)
    return load_lines(store, rows)


def rebuild(store: MartStore, rows: DataFrame) -> LoadResult:
    """Replace the whole star schema with one built only from ``rows``.

    Validation runs before any table is written; the new tables become
    visible, and every earlier load invisible, only at the commit.
    """
    ensure_checkpoint_dir(store.spark)
    load, attempt = store.begin()
    lines, rejected = _stage(store, load, attempt, rows, False)
    new = {name: build_label_dimension(lines, label, key) for name, key, label in LABEL_DIMENSIONS}
    new["dim_candidate"] = build_candidate_dimension(lines)
    new["dim_date"] = build_date_dimension(lines)
    written = {name: conform(store.write(name, load, attempt, conform(df, MART_SCHEMAS[name])),
                             MART_SCHEMAS[name])
               for name, df in new.items()}
    facts = _fact_rows(lookup_keys(lines, written), 1)
    fact_rows = store.write("fact_hiring", load, attempt, facts)
    n = fact_rows.count()
    zero = {name: 0 for name in ID_TABLES}
    store.commit(load, attempt, "rebuild", n, rejected, max_ids=_new_max_ids(zero, {**written, "fact_hiring": fact_rows}))
    return LoadResult(load, attempt, n, rejected, conform(fact_rows, FACT_HIRING_SCHEMA))


# Reference SQL (DuckDB dialect): the facts each load appends.

def _load_sql(distinct_lines: bool, first: str = "0") -> str:
    from starmart.operators.dimensions import _accepted_ctes, new_keys_ctes

    source = ("(SELECT DISTINCT * FROM accepted)" if distinct_lines else "accepted")
    ctes = _accepted_ctes()
    if distinct_lines:
        ctes = ctes.replace("accepted AS (", "accepted_all AS (", 1) + \
            ", accepted AS (SELECT DISTINCT * FROM accepted_all)"
        source = "accepted"
    return f"""
WITH {ctes}, {new_keys_ctes(first)},
tech AS (SELECT technology, min(technology_id) AS technology_id FROM
  (SELECT technology, technology_id FROM dim_technology UNION ALL SELECT technology, technology_id FROM new_technology) GROUP BY 1),
sen AS (SELECT seniority, min(seniority_id) AS seniority_id FROM
  (SELECT seniority, seniority_id FROM dim_seniority UNION ALL SELECT seniority, seniority_id FROM new_seniority) GROUP BY 1),
ctry AS (SELECT country, min(country_id) AS country_id FROM
  (SELECT country, country_id FROM dim_country UNION ALL SELECT country, country_id FROM new_country) GROUP BY 1),
cand AS (SELECT email, min(candidate_id) AS candidate_id FROM
  (SELECT email, candidate_id FROM dim_candidate UNION ALL SELECT email, candidate_id FROM new_candidate) GROUP BY 1)
SELECT CAST((SELECT coalesce(max(fact_id), 0) FROM fact_hiring)
            + row_number() OVER (ORDER BY a.received_at, a.source_file, a.line_no) AS BIGINT) AS fact_id,
       CAST(cand.candidate_id AS BIGINT) AS candidate_id, CAST(tech.technology_id AS BIGINT) AS technology_id,
       CAST(sen.seniority_id AS BIGINT) AS seniority_id, CAST(ctry.country_id AS BIGINT) AS country_id,
       a.date_id, a.yoe, a.code_challenge_score, a.technical_interview_score, a.hired
FROM {source} a
LEFT JOIN cand ON cand.email = a.email
LEFT JOIN tech ON tech.technology = a.technology
LEFT JOIN sen ON sen.seniority = a.seniority
LEFT JOIN ctry ON ctry.country = a.country
"""


LOAD_HIRING_MART_SQL = _load_sql(False)
INGEST_NEW_FILES_SQL = _load_sql(True)
STREAM_APPLICATIONS_TO_MART_SQL = _load_sql(True, "row(received_at, source_file)")


def _rebuild_sql() -> str:
    from starmart.operators.dimensions import FIRST_LINES_CTE, _accepted_ctes

    return f"""
WITH {_accepted_ctes()}, {FIRST_LINES_CTE},
tech AS (SELECT technology, row_number() OVER (ORDER BY technology) AS technology_id
         FROM (SELECT DISTINCT technology FROM accepted)),
sen AS (SELECT seniority, row_number() OVER (ORDER BY seniority) AS seniority_id
        FROM (SELECT DISTINCT seniority FROM accepted)),
ctry AS (SELECT country, row_number() OVER (ORDER BY country) AS country_id
         FROM (SELECT DISTINCT country FROM accepted)),
cand AS (SELECT email, row_number() OVER (ORDER BY received_at, source_file, line_no) AS candidate_id
         FROM first_lines)
SELECT CAST(row_number() OVER (ORDER BY a.received_at, a.source_file, a.line_no) AS BIGINT) AS fact_id,
       CAST(cand.candidate_id AS BIGINT) AS candidate_id, CAST(tech.technology_id AS BIGINT) AS technology_id,
       CAST(sen.seniority_id AS BIGINT) AS seniority_id, CAST(ctry.country_id AS BIGINT) AS country_id,
       a.date_id, a.yoe, a.code_challenge_score, a.technical_interview_score, a.hired
FROM accepted a
JOIN cand ON cand.email = a.email
JOIN tech ON tech.technology = a.technology
JOIN sen ON sen.seniority = a.seniority
JOIN ctry ON ctry.country = a.country
"""


REBUILD_MART_FROM_SCRATCH_SQL = _rebuild_sql()

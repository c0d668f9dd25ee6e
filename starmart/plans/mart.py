"""A Parquet star schema that loads incrementally and survives restarts.

Layout under the mart root::

    <root>/<table>/load=<L>/attempt=<A>/part-*.parquet   rows a load added
    <root>/_files/load=<L>/attempt=<A>/                   per-file verdicts of that load
    <root>/_commits/load=<L>/attempt=<A>/                 one row: the load is committed

A load writes everything under a fresh attempt id and commits by writing
its row in ``_commits`` last. Readers keep only committed attempts (a
partition filter, so uncommitted folders are never even listed for data).
A job that stops half way therefore leaves nothing visible, and running it
again computes the same load number and the same ids from the same
committed state. Nothing is ever deleted: a rebuild is a commit that hides
every earlier one.

An existing mart stored as ``<folder>/<table>.parquet`` can be attached as
the starting content, so a first incremental load does not copy it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.tables import FACT_HIRING_SCHEMA, FACT_ORIGIN_SCHEMA, MART_SCHEMAS, TableFolder, conform

# Tables whose largest id each commit records, so the next load need not scan them.
ID_TABLES = {
    "fact_hiring": "fact_id", "dim_candidate": "candidate_id", "dim_technology": "technology_id",
    "dim_seniority": "seniority_id", "dim_country": "country_id",
}

COMMIT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("facts", T.LongType()),
    T.StructField("rejected_files", T.LongType()),
    T.StructField("max_ids", T.MapType(T.StringType(), T.LongType())),
])


# Files whose facts from loads before ``since`` are out of date.
RESTATED = "_restated"

# Commit kinds whose attempt holds the whole visible content of the store.
STARTING_KINDS = ("rebuild", "compact", "repair")


@dataclass(frozen=True)
class Commit:
    load: int
    attempt: str
    kind: str
    tag: str | None
    max_ids: dict | None = None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


class CommittedFolders:
    """Folders of rows written in numbered, committed loads under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] | None = None

    # -- committed state -------------------------------------------------
    def commits(self, refresh: bool = False) -> list[Commit]:
        """Committed loads in load order (one small row per load)."""
        if self._commits is None or refresh:
            path = f"{self.root}/_commits"
            if not path_exists(self.spark, path):
                self._commits = []
            else:
                rows = (self.spark.read.parquet(path).select("load", "attempt", "kind", "tag", "max_ids")
                        .orderBy("load").collect())
                self._commits = [Commit(int(r["load"]), str(r["attempt"]), r["kind"], r["tag"],
                                        dict(r["max_ids"]) if r["max_ids"] is not None else None)
                                 for r in rows]
        return self._commits

    def last_load(self) -> int:
        cs = self.commits()
        return cs[-1].load if cs else 0

    def visible_attempts(self) -> tuple[list[str], bool]:
        """Attempt ids whose rows are visible, and whether the base is still visible.

        A rebuild, a repair or a compaction starts over: it holds every visible row, so
        earlier attempts (and the attached base) are hidden from then on.
        """
        cs = self.commits()
        start = 0
        for i, c in enumerate(cs):
            if c.kind in STARTING_KINDS:
                start = i
        use_base = not any(c.kind in STARTING_KINDS for c in cs)
        return [c.attempt for c in cs[start:]], use_base

    def load_history(self) -> DataFrame:
        """One row per committed load: load, kind, tag, facts, rejected files, files recorded."""
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame(
                [], "load int, kind string, tag string, facts bigint, rejected_files bigint, files bigint")
        commits = self.spark.read.parquet(path)
        attempts = [c.attempt for c in self.commits()]
        commits = commits.where(F.col("attempt").isin(attempts))
        files_path = f"{self.root}/_files"
        if path_exists(self.spark, files_path):
            files = (self.spark.read.parquet(files_path).where(F.col("attempt").isin(attempts))
                     .groupBy("attempt").agg(F.count(F.lit(1)).alias("files")))
            commits = commits.join(files, "attempt", "left")
        else:
            commits = commits.withColumn("files", F.lit(None).cast("long"))
        return commits.select(F.col("load").cast("int").alias("load"), "kind", "tag", "facts",
                              "rejected_files", F.coalesce("files", F.lit(0)).cast("long").alias("files"))

    def stored(self, folder: str, schema: T.StructType | None) -> DataFrame | None:
        attempts, _ = self.visible_attempts()
        path = f"{self.root}/{folder}"
        if not attempts or not path_exists(self.spark, path):
            return None
        df = self.spark.read.parquet(path).where(F.col("attempt").isin(attempts))
        return conform(df, schema) if schema is not None else df.drop("load", "attempt")

    # -- writing ---------------------------------------------------------
    def begin(self) -> tuple[int, str]:
        """The next load number and a fresh attempt id."""
        return self.last_load() + 1, "a" + uuid.uuid4().hex

    def attempt_path(self, folder: str, load: int, attempt: str) -> str:
        return f"{self.root}/{folder}/load={load}/attempt={attempt}"

    def write(self, folder: str, load: int, attempt: str, df: DataFrame) -> DataFrame:
        """Write rows of an attempt (a new folder) and return them read back."""
        path = self.attempt_path(folder, load, attempt)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, load: int, attempt: str, kind: str, facts: int = 0, rejected: int = 0,
               tag: str | None = None, max_ids: dict | None = None) -> None:
        """Make the attempt's rows visible: its row in ``_commits`` is written last."""
        tops = {k: int(v) for k, v in max_ids.items()} if max_ids is not None else None
        row = self.spark.createDataFrame([(kind, tag, int(facts), int(rejected), tops)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("errorifexists").parquet(self.attempt_path("_commits", load, attempt))
        self._commits = None


class MartStore(CommittedFolders):
    """Read and append to a star schema at ``root``, optionally on top of ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: TableFolder | None = None):
        super().__init__(spark, root)
        self.base = base

    def max_ids(self) -> dict[str, int]:
        """The largest id of each numbered table, from the last commit that recorded
        them; only a store without such a commit scans the tables (one small job)."""
        for c in reversed(self.commits()):
            if c.max_ids is not None and set(ID_TABLES) <= set(c.max_ids):
                return dict(c.max_ids)
        parts = [self.read(name).agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("top"))
                 .select(F.lit(name).alias("t"), "top") for name, key in ID_TABLES.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return {r["t"]: int(r["top"]) for r in out.collect()}

    def stored(self, folder: str, schema: T.StructType | None) -> DataFrame | None:
        found = self._stored_facts() if folder == "fact_hiring" else super().stored(folder, None)
        return found if found is None or schema is None else conform(found, schema)

    def _stored_facts(self) -> DataFrame | None:
        """Facts that loads have added, with their origin, without those that a restated file has replaced since."""
        attempts, _ = self.visible_attempts()
        path = f"{self.root}/fact_hiring"
        if not attempts or not path_exists(self.spark, path):
            return None
        schema = T.StructType([*FACT_HIRING_SCHEMA, *FACT_ORIGIN_SCHEMA])
        facts = self.spark.read.schema(schema).parquet(path).where(F.col("attempt").isin(attempts))
        restated = super().stored(RESTATED, None)
        if restated is not None:
            old = (facts["source_file"] == restated["source_file"]) & (facts["load"] < restated["since"])
            facts = facts.join(restated, old, "left_anti")
        return facts.drop("load", "attempt")

    def facts_with_origin(self) -> DataFrame:
        """All visible facts with the file and line that each came from, null for those of the attached base."""
        stored, (_, use_base) = self._stored_facts(), self.visible_attempts()
        if use_base or stored is None:
            base = MartStore(self.spark, f"{self.root}/_none", self.base).read("fact_hiring")
            stored = base if stored is None else stored.unionByName(base, allowMissingColumns=True)
        return conform(stored.withColumns({f.name: F.lit(None) for f in FACT_ORIGIN_SCHEMA if f.name not in stored.columns}),
                       T.StructType([*FACT_HIRING_SCHEMA, *FACT_ORIGIN_SCHEMA]))

    def has_table(self, name: str) -> bool:
        _, use_base = self.visible_attempts()
        if use_base and self.base is not None and path_exists(self.spark, self.base.path(name)):
            return True
        return self.stored(name, MART_SCHEMAS[name]) is not None

    def read(self, name: str) -> DataFrame:
        """The visible rows of one mart table."""
        schema = MART_SCHEMAS[name]
        _, use_base = self.visible_attempts()
        parts = []
        if use_base and self.base is not None and path_exists(self.spark, self.base.path(name)):
            parts.append(conform(self.base.read(name), schema))
        stored = self.stored(name, schema)
        if stored is not None:
            parts.append(stored)
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def appended(self, name: str) -> DataFrame:
        """Rows of one table that loads into this store added (the attached base excluded)."""
        stored = self.stored(name, MART_SCHEMAS[name])
        return stored if stored is not None else self.spark.createDataFrame([], MART_SCHEMAS[name])

    def mart(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in MART_SCHEMAS}

    def file_ledger(self) -> DataFrame | None:
        """Per-file verdicts of all committed loads (None before the first)."""
        return self.stored("_files", None)

    def compact(self, files_per_table: int | None = None) -> int:
        """Rewrite all visible rows of every table and of the file ledger as one
        new attempt, so that readers list a few files instead of one folder per
        load. Earlier folders stay on disk but are hidden; returns the load number.
        """
        load, attempt = self.begin()
        for name in MART_SCHEMAS:
            df = self.facts_with_origin() if name == "fact_hiring" else self.read(name)
            if files_per_table:
                df = df.repartition(files_per_table)
            self.write(name, load, attempt, df)
        ledger = self.file_ledger()
        if ledger is not None:
            self.write("_files", load, attempt, ledger)
        self.commit(load, attempt, "compact", 0, 0, max_ids=self.max_ids())
        return load

    def create_tables(self) -> list[str]:
        """Create every absent table empty with the star's schema; return those created."""
        created = []
        missing = [n for n in MART_SCHEMAS if not self.has_table(n)]
        if not missing:
            return created
        load, attempt = self.begin()
        for name in missing:
            self.write(name, load, attempt, self.spark.createDataFrame([], MART_SCHEMAS[name]))
            created.append(name)
        self.commit(load, attempt, "create", 0, 0)
        return created

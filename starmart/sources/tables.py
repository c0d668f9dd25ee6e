"""Schemas of the raw lines and the star schema, and readers for a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One raw application line: every field as text, plus where and when it arrived.
APPLICATION_ROW_SCHEMA = _schema(
    ("source_file", _S), ("line_no", _I), ("received_at", T.TimestampNTZType()),
    ("first_name", _S), ("last_name", _S), ("email", _S), ("application_date", _S),
    ("country", _S), ("yoe", _S), ("seniority", _S), ("technology", _S),
    ("code_challenge_score", _S), ("technical_interview_score", _S),
)

DIM_DATE_SCHEMA = _schema(
    ("date_id", _I), ("full_date", T.DateType()), ("day", _I), ("month", _I),
    ("month_name", _S), ("quarter", _I), ("year", _I),
)
DIM_TECHNOLOGY_SCHEMA = _schema(("technology_id", _L), ("technology", _S))
DIM_SENIORITY_SCHEMA = _schema(("seniority_id", _L), ("seniority", _S))
DIM_COUNTRY_SCHEMA = _schema(("country_id", _L), ("country", _S))
DIM_CANDIDATE_SCHEMA = _schema(
    ("candidate_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
)
FACT_HIRING_SCHEMA = _schema(
    ("fact_id", _L), ("candidate_id", _L), ("technology_id", _L), ("seniority_id", _L),
    ("country_id", _L), ("date_id", _I), ("yoe", _I), ("code_challenge_score", _D),
    ("technical_interview_score", _D), ("hired", _I),
)

# The application line that a fact came from, stored beside it; null for facts of unknown origin.
FACT_ORIGIN_SCHEMA = _schema(("source_file", _S), ("line_no", _I))

# The six mart tables in the order reports list them.
MART_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_technology": DIM_TECHNOLOGY_SCHEMA,
    "dim_seniority": DIM_SENIORITY_SCHEMA,
    "dim_country": DIM_COUNTRY_SCHEMA,
    "dim_candidate": DIM_CANDIDATE_SCHEMA,
    "fact_hiring": FACT_HIRING_SCHEMA,
}

# Label dimensions: table, id column, natural-key column.
LABEL_DIMENSIONS = (
    ("dim_technology", "technology_id", "technology"),
    ("dim_seniority", "seniority_id", "seniority"),
    ("dim_country", "country_id", "country"),
)

# Foreign keys of the fact table: fact column, dimension table, dimension key.
FACT_FOREIGN_KEYS = (
    ("candidate_id", "dim_candidate", "candidate_id"),
    ("technology_id", "dim_technology", "technology_id"),
    ("seniority_id", "dim_seniority", "seniority_id"),
    ("country_id", "dim_country", "country_id"),
    ("date_id", "dim_date", "date_id"),
)

# Primary and natural keys that must be unique: table and column.
UNIQUE_KEYS = (
    ("dim_date", "date_id"),
    ("dim_technology", "technology_id"), ("dim_technology", "technology"),
    ("dim_seniority", "seniority_id"), ("dim_seniority", "seniority"),
    ("dim_country", "country_id"), ("dim_country", "country"),
    ("dim_candidate", "candidate_id"), ("dim_candidate", "email"),
    ("fact_hiring", "fact_id"),
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class TableFolder:
    """A folder holding one Parquet table per name (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def application_rows(self) -> DataFrame:
        return self.read("application_rows")

    def mart(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in MART_SCHEMAS}

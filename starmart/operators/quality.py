"""Integrity checks of the mart.

Parquet enforces no key, null or domain rule, so each rule of the star
schema is a Spark job that returns its violations. Null counts are one
aggregate per table; uniqueness is a group-by on the key; foreign keys are
anti joins against the distinct dimension keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import FACT_FOREIGN_KEYS, MART_SCHEMAS, UNIQUE_KEYS

Mart = dict[str, DataFrame]


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(mart: Mart) -> DataFrame:
    """table_name, column_name, nulls for every column of the six tables."""
    parts = []
    for name in MART_SCHEMAS:
        df = mart[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "nulls")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("nulls").cast("long").alias("nulls")))
    return _union_all(parts)


def _as_text(c: str, df: DataFrame) -> F.Column:
    return F.col(c).cast("string")


def repeated_keys(mart: Mart) -> DataFrame:
    """Key values that occur in more than one row, per key target."""
    parts = []
    for table, column in UNIQUE_KEYS:
        df = mart[table]
        rep = (df.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1))
        parts.append(rep.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                _as_text(column, df).alias("value"),
                                F.col("occurrences").cast("long").alias("occurrences")))
    return _union_all(parts)


def hired_domain_violations(mart: Mart, allowed=(0, 1)) -> DataFrame:
    """Facts whose hired flag is null or outside ``allowed``."""
    f = mart["fact_hiring"]
    return f.where(F.col("hired").isNull() | ~F.col("hired").isin(list(allowed))).select("fact_id", "hired")


def foreign_key_violations(mart: Mart) -> DataFrame:
    """One row per fact and key column without a matching dimension row."""
    f = mart["fact_hiring"]
    parts = []
    for column, dim, key in FACT_FOREIGN_KEYS:
        keys = mart[dim].select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
        miss = f.select("fact_id", column).join(keys, column, "left_anti")
        parts.append(miss.select("fact_id", F.lit(column).alias("column_name"),
                                 F.col(column).cast("long").alias("value")))
    return _union_all(parts)


def integrity_report(mart: Mart) -> DataFrame:
    """check, table_name, column_name, violations for every rule, zeros included."""
    nn = null_counts(mart).select(F.lit("not_null").alias("check"), "table_name", "column_name",
                                  F.col("nulls").alias("violations"))
    uq_parts = []
    for table, column in UNIQUE_KEYS:
        df = mart[table]
        rep = (df.where(F.col(column).isNotNull()).groupBy(column).count()
               .where(F.col("count") > 1))
        uq_parts.append(rep.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("unique").alias("check"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), F.col("violations").cast("long")))
    dom = hired_domain_violations(mart).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("domain").alias("check"), F.lit("fact_hiring").alias("table_name"),
        F.lit("hired").alias("column_name"), F.col("violations").cast("long"))
    f = mart["fact_hiring"]
    fk_parts = []
    for column, dim, key in FACT_FOREIGN_KEYS:
        keys = mart[dim].select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
        miss = f.select(column).join(keys, column, "left_anti")
        fk_parts.append(miss.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("foreign_key").alias("check"), F.lit("fact_hiring").alias("table_name"),
            F.lit(column).alias("column_name"), F.col("violations").cast("long")))
    return _union_all([nn, *uq_parts, dom, *fk_parts])


# Reference SQL (DuckDB dialect) over the mart tables.

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS nulls FROM {t}"
    for t, schema in MART_SCHEMAS.items() for f in schema.fields)

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_KEYS)

CHECK_HIRED_DOMAIN_SQL = "SELECT fact_id, hired FROM fact_hiring WHERE hired IS NULL OR hired NOT IN (0, 1)"

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT fact_id, '{c}' AS column_name, CAST({c} AS BIGINT) AS value FROM fact_hiring f "
    f"WHERE NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{c})"
    for c, d, k in FACT_FOREIGN_KEYS)

MART_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT 'not_null' AS \"check\", table_name, column_name, nulls AS violations FROM ({CHECK_NOT_NULL_SQL})"]
    + [f"SELECT 'unique', '{t}', '{c}', CAST((SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
       f"GROUP BY {c} HAVING count(*) > 1)) AS BIGINT)" for t, c in UNIQUE_KEYS]
    + [f"SELECT 'domain', 'fact_hiring', 'hired', CAST((SELECT count(*) FROM ({CHECK_HIRED_DOMAIN_SQL})) AS BIGINT)"]
    + [f"SELECT 'foreign_key', 'fact_hiring', '{c}', CAST((SELECT count(*) FROM fact_hiring f "
       f"WHERE NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{c})) AS BIGINT)"
       for c, d, k in FACT_FOREIGN_KEYS])

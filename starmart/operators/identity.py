"""Candidate identity clusters: emails that probably belong to one person.

Two emails are linked when their lower-cased forms are equal or when both
occur on lines with the same (first_name, last_name). Instead of emitting
every pair of emails that share a name (quadratic in a popular name), each
email is linked to the smallest email of each name pair it was used with and of its
lower-cased form, so the links are linear in the lines.
Emails are numbered once, in their order, and only numbers are linked: the smallest
number of a connected component is that of its smallest email, which names the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.defaults import MISSING_TEXT
from starmart.operators.components import connected_components
from starmart.operators.keys import with_sequence_ids
from starmart.session import staged

PLACEHOLDER_EMAIL = "candidate@example.org"


def names_of_emails(cleaned: DataFrame, excluded=(MISSING_TEXT, PLACEHOLDER_EMAIL),
                    missing_text: str = MISSING_TEXT) -> DataFrame:
    """Each email with every (first_name, last_name) it has, once; both are null where one is missing."""
    lines = cleaned.where(~F.col("email").isin(list(excluded)))
    named = (F.col("first_name") != missing_text) & (F.col("last_name") != missing_text)
    return lines.select("email", *(F.when(named, F.col(c)).alias(c) for c in ("first_name", "last_name"))).distinct()


def _to_smallest(keyed: DataFrame, *key: str) -> DataFrame:
    """Links from each ``id`` to the smallest one with the same ``key``."""
    smallest = keyed.groupBy(*key).agg(F.min("id").alias("near"))
    return keyed.join(smallest, list(key)).where("id > near").select("id", "near")


def connected_emails(names: DataFrame) -> DataFrame:
    """email, cluster (smallest email of its component) for every email of ``names``."""
    names = staged(names, "names_of_emails")
    emails = staged(with_sequence_ids(names.select("email").distinct(), ["email"], "id"), "numbered_emails")
    by_name = _to_smallest(names.where("first_name is not null").join(emails, "email").drop("email"), "first_name", "last_name")
    # Emails that differ in case only: one of them has an upper-case letter.
    lower = F.lower("email").alias("key")
    mixed = staged(emails.where(F.col("email") != F.lower("email")).select(lower).distinct(), "mixed_case_emails")
    by_case = _to_smallest(emails.select(lower, "id").join(mixed, "key", "left_semi"), "key")
    found = connected_components(by_name.union(by_case)).withColumnRenamed("node", "id")
    centres = emails.select(F.col("id").alias("component"), F.col("email").alias("cluster"))
    linked = found.where("id > component").join(centres, "component").select("id", "cluster")
    return emails.join(linked, "id", "left").select("email", F.coalesce("cluster", "email").alias("cluster"))


def candidate_identity_clusters(cleaned: DataFrame) -> DataFrame:
    """email, cluster, size: the identity cluster of every real candidate email."""
    clusters = connected_emails(names_of_emails(cleaned))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return clusters.join(sizes, "cluster").select("email", "cluster", "size")

"""Identity clusters against a brute-force union-find; approximate aggregates within bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.operators.identity import PLACEHOLDER_EMAIL, candidate_identity_clusters
from starmart.operators.profiling import approx_candidates_by_country, approx_score_quantiles_by_technology
from starmart.operators.cleaning import clean_applications
from starmart.sources.tables import TableFolder

# Made-up cleaned lines: a chain linked by names and by case, a popular name
# shared by many emails, missing names, the placeholder and 'nan' emails.
LINES = [
    ("a@x.org", "Ana", "Ruiz"), ("A@x.org", "Bo", "Li"), ("b@x.org", "Bo", "Li"),
    ("c@x.org", "Cy", "Ng"), ("C@X.ORG", "Di", "Oz"), ("d@x.org", "Di", "Oz"),
    ("e@x.org", "nan", "Oz"), ("f@x.org", "Di", "nan"), ("nan", "Ana", "Ruiz"),
    (PLACEHOLDER_EMAIL, "Bo", "Li"), ("g@x.org", "Gus", "Ma"),
    *[(f"pop{i}@x.org", "Pat", "Lee") for i in range(40)],
    ("pop0@x.org", "Zed", "Q"), ("z@x.org", "Zed", "Q"),
]


def brute_force(lines):
    nodes = sorted({e for e, _, _ in lines if e not in ("nan", PLACEHOLDER_EMAIL)})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a in nodes:
        for b in nodes:
            if a.lower() == b.lower():
                union(a, b)
    by_name = {}
    for e, f, l in lines:
        if e in parent and f != "nan" and l != "nan":
            by_name.setdefault((f, l), set()).add(e)
    for group in by_name.values():
        g = sorted(group)
        for x in g[1:]:
            union(g[0], x)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_identity_clusters_match_brute_force(spark):
    df = spark.createDataFrame(LINES, "email string, first_name string, last_name string")
    got = {r["email"]: (r["cluster"], r["size"]) for r in candidate_identity_clusters(df).collect()}
    assert got == brute_force(LINES)
    assert got["z@x.org"] == ("pop0@x.org", 41)
    assert got["A@x.org"] == ("A@x.org", 3)


def test_approx_distinct_emails_within_bound(spark, sf01):
    cleaned = clean_applications(TableFolder(spark, sf01).application_rows())
    exact = {r[0]: r[1] for r in cleaned.groupBy("country").agg(F.countDistinct("email")).collect()}
    approx = {r[0]: r[1] for r in approx_candidates_by_country(cleaned).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= max(0.05 * n, 2), c


def test_approx_quartiles_are_group_values_near_rank(spark, sf01):
    t = TableFolder(spark, sf01)
    facts, tech = t.read("fact_hiring"), t.read("dim_technology")
    got = approx_score_quantiles_by_technology(facts, tech).collect()
    scores = {}
    for r in facts.join(tech, "technology_id").where(F.col("code_challenge_score").isNotNull()).select(
            "technology", "code_challenge_score").collect():
        scores.setdefault(r[0], []).append(r[1])
    assert {r["technology"] for r in got} == set(scores)
    for r in got:
        vals = sorted(scores[r["technology"]])
        n = len(vals)
        assert r["n"] == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            est = r[col]
            assert est in vals
            rank = sum(1 for v in vals if v <= est)
            lo = sum(1 for v in vals if v < est) + 1
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= rank + 0.01 * n

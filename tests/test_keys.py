"""Gap-free surrogate ids: order, gaps and independence from partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators.keys import with_sequence_ids


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.text(alphabet="abc", max_size=3)), max_size=60),
       st.integers(1, 9), st.integers(1, 1000))
def test_ids_follow_order_without_gaps(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "k int, s string")
    out = with_sequence_ids(df, ["k", "s"], "id", start, num_partitions=parts).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(start, start + len(rows)))
    by_id = [(r["k"], r["s"]) for r in sorted(out, key=lambda r: r["id"])]
    assert by_id == sorted(rows)


def test_hot_key_is_spread_and_numbered(spark):
    # A third of the rows share one order key; ties still get distinct ids.
    rows = [(0, i) for i in range(300)] + [(i, i) for i in range(1, 601)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = with_sequence_ids(df, ["k", "v"], "id", 1, num_partitions=7)
    got = sorted((r["id"], r["k"], r["v"]) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, 901))
    assert [(g[1], g[2]) for g in got] == sorted(rows)

"""Hot-key joins give exactly the plain join's rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.skew import hot_key_join, hot_keys


@pytest.fixture(scope="module")
def skewed(spark):
    # A third of the rows share one key; some keys are null or missing from the dimension.
    many = [("hot", i) for i in range(3000)] + [(f"k{i % 500}", i) for i in range(6000)]
    many += [(None, -1), ("absent", -2)]
    dim = [("hot", 1)] + [(f"k{i}", i + 2) for i in range(400)]
    return (spark.createDataFrame(many, "key string, v int"),
            spark.createDataFrame(dim, "key string, id int"))


def test_hot_keys_finds_the_dominant_key(skewed):
    many, _ = skewed
    assert hot_keys(many, "key", fraction=0.5)[0] == "hot"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_equals_plain_join(skewed, how):
    many, dim = skewed
    plain = sorted(map(tuple, many.join(dim, "key", how).collect()), key=repr)
    split = sorted(map(tuple, hot_key_join(many, dim, "key", how, hot=["hot", "k1"]).collect()), key=repr)
    assert split == plain
    found = sorted(map(tuple, hot_key_join(many, dim, "key", how).collect()), key=repr)
    assert found == plain


def test_hot_keys_compute_their_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def key_of(n: int) -> str:
        computed.add(1)
        return "hot" if n % 2 else f"k{n}"

    rows = spark.range(200).select(F.udf(key_of, "string")("id").alias("key"))
    assert hot_keys(rows, "key", fraction=1.0, hot_share=0.1) == ["hot"]
    assert computed.value == 200

"""The JVM compiles only methods of up to 8,000 bytes of bytecode; larger ones run several times slower."""

from __future__ import annotations

import re

from starmart.operators.cleaning import clean_applications
from starmart.sources.tables import APPLICATION_ROW_SCHEMA


def test_generated_cleaning_code_is_small_enough_to_be_compiled(spark, scratch, capsys):
    spark.createDataFrame([], APPLICATION_ROW_SCHEMA).write.parquet(f"{scratch}/rows")
    cleaned = clean_applications(spark.read.parquet(f"{scratch}/rows"))
    cleaned.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000

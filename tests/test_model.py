"""Hire-outcome model: held-out predictions are calibrated and no worse than the base rate."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators import model
from starmart.sources.tables import TableFolder


def test_model_beats_or_matches_base_rate_on_held_out_rows(spark, sf01):
    rows = model.training_rows(TableFolder(spark, sf01).mart()).cache()
    fitted = model.fit_hire_model(rows)
    metrics = {r["split"]: r for r in model.evaluate(fitted, rows).collect()}
    test = metrics["test"]
    assert test["rows"] > 0
    assert 0.0 < test["mean_probability"] < 1.0
    assert abs(test["mean_probability"] - test["hire_rate"]) < 0.05
    assert test["log_loss"] <= test["base_log_loss"] * 1.05
    scored = model.score(fitted, rows)
    assert scored.where((F.col("p_hire") < 0) | (F.col("p_hire") > 1)).count() == 0

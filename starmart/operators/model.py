"""Hire-outcome model: probability that an application ends in a hire.

Only attributes known before the interviews are used: years of experience,
seniority, technology, country and the application date (year, month).
Features are built with Spark ML (string indexing, one-hot encoding,
vector assembly) and a logistic regression is fitted with distributed
gradient aggregation, so training scales with the fact table. A
deterministic hash of fact_id splits train and held-out rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATEGORICAL = ("seniority", "technology", "country")
NUMERIC = ("yoe_clipped", "year", "month")

METRICS_SCHEMA = T.StructType([
    T.StructField("split", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("hire_rate", T.DoubleType()), T.StructField("mean_probability", T.DoubleType()),
    T.StructField("log_loss", T.DoubleType()), T.StructField("base_log_loss", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
])


def training_rows(mart: dict[str, DataFrame]) -> DataFrame:
    """Facts with a known 0/1 outcome and their readable pre-interview attributes."""
    f = mart["fact_hiring"].where(F.col("hired").isin(0, 1))
    rows = (f.join(mart["dim_technology"].select("technology_id", "technology"), "technology_id")
            .join(mart["dim_seniority"].select("seniority_id", "seniority"), "seniority_id")
            .join(mart["dim_country"].select("country_id", "country"), "country_id")
            .join(mart["dim_date"].select("date_id", "year", "month"), "date_id"))
    return rows.select(
        "fact_id", F.col("hired").cast("double").alias("label"),
        # Experience is clipped so that a typo such as 9999999 years does not dominate.
        F.least(F.greatest(F.col("yoe"), F.lit(0)), F.lit(50)).cast("double").alias("yoe_clipped"),
        F.col("year").cast("double").alias("year"), F.col("month").cast("double").alias("month"),
        *CATEGORICAL,
        (F.abs(F.xxhash64("fact_id")) % 10 < 8).alias("is_train"))


def hire_model_pipeline(reg_param: float = 0.01) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=50, standardization=True)
    return Pipeline(stages=[*idx, enc, asm, lr])


def fit_hire_model(rows: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return hire_model_pipeline(reg_param).fit(rows.where(F.col("is_train")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """fact_id, label, probability of a hire, split for every row."""
    from pyspark.ml.functions import vector_to_array

    pred = model.transform(rows)
    return pred.select("fact_id", "label", "is_train",
                       vector_to_array("probability")[1].alias("p_hire"))


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per split: rows, hire rate, mean probability, log loss against the
    training base rate, and area under the ROC curve."""
    pred = model.transform(rows)
    auc_eval = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    scored = score(model, rows)
    base = rows.where(F.col("is_train")).agg(F.avg("label").alias("b")).first()["b"] or 0.0
    eps = 1e-12
    p = F.least(F.greatest(F.col("p_hire"), F.lit(eps)), F.lit(1 - eps))
    b = min(max(base, eps), 1 - eps)
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    bl = -(F.col("label") * F.log(F.lit(b)) + (1 - F.col("label")) * F.log(F.lit(1 - b)))
    stats = scored.groupBy("is_train").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("hire_rate"),
        F.avg("p_hire").alias("mean_probability"), F.avg(ll).alias("log_loss"),
        F.avg(bl).alias("base_log_loss"))
    out = []
    for r in stats.collect():
        part = pred.where(F.col("is_train") == r["is_train"])
        auc = auc_eval.evaluate(part) if r["rows"] and 0 < r["hire_rate"] < 1 else None
        out.append(("train" if r["is_train"] else "test", int(r["rows"]), float(r["hire_rate"]),
                    float(r["mean_probability"]), float(r["log_loss"]), float(r["base_log_loss"]),
                    None if auc is None else float(auc)))
    return rows.sparkSession.createDataFrame(out, METRICS_SCHEMA)

"""How likely a queued morning call is to complete, from what is known before dialling.

A logistic regression (Spark ML) over one-hot call attributes: phone owner,
call type, site, language and weekday. Outcome, audio and afternoon columns
are never features. It trains on calls before a cut-off date and scores the
calls from that date on, so the score is always out of time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import as_date
from carecall.functions.events import is_exactly

FEATURES = ["phone_type", "call_type", "site", "language", "weekday"]


def propensity_rows(calls: DataFrame) -> DataFrame:
    """Queued morning actual calls with the allowed features and the completion label."""
    return calls.where(F.col("actual_call") & F.coalesce(F.col("morning_at_queued"), F.lit(False))).select(
        "uuid", "date", "phone_type", "call_type", "site", "language",
        F.dayofweek("date").cast("string").alias("weekday"),
        is_exactly("morning_endstatus", "Completed").cast("double").alias("label"),
    )


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    # One indexer over all columns fits every vocabulary in a single pass over the data.
    idx = [StringIndexer(inputCols=FEATURES, outputCols=[f"{c}_i" for c in FEATURES], handleInvalid="keep")]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in FEATURES], outputCols=[f"{c}_v" for c in FEATURES],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[*idx, ohe, vec, lr])


@dataclass
class PropensityResult:
    scores: DataFrame
    model: PipelineModel
    auc: float | None


def answer_propensity_model(
    calls: DataFrame,
    cutoff: dt.date | str = "2024-03-01",
    model_path: str | None = None,
    evaluate: bool = True,
) -> PropensityResult:
    """Fit on rows dated before ``cutoff``, score rows dated on or after it.

    ``scores`` has (uuid, p_completed). The fitted pipeline is saved to
    ``model_path`` when given, and ``auc`` is the ROC AUC on the scored
    rows (None when not evaluated or a class is missing).
    """
    day = as_date(cutoff)
    rows = propensity_rows(calls)
    train = rows.where(F.col("date") < F.lit(day))
    test = rows.where(F.col("date") >= F.lit(day))
    model = propensity_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).select(
        "uuid", "label", vector_to_array("probability")[1].alias("p_completed")
    )
    auc = None
    if evaluate:
        if scored.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(rawPredictionCol="p_completed", labelCol="label").evaluate(scored)
    return PropensityResult(scored.select("uuid", "p_completed"), model, auc)

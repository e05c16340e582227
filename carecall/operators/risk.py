"""Which patients in care are likely to drop out."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig
from carecall.functions.events import is_exactly
from carecall.functions.messages import allowed_or
from carecall.functions.text import site_prefix
from carecall.operators.cohorts import in_care

#: Shares of a patient's time in the ledger, so that they mean the same after a short stay as after a long one.
SHARES = ["missed_share", "dialled_share", "heard_share"]
FLAGS = ["listed", "consented", "assigned", "enrolled_late"]
KINDS = ["site_group", "language", "owner"]


def risk_features(
    patients: DataFrame, enrolments: DataFrame, assignments: DataFrame, calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per patient: missed visits and calls as shares, flags from the records, and kinds from short lists.

    A patient counts as ``enrolled_late`` from the first week of 2024 (programme week 32) on. Totals and dates of calls are
    left out: they stop when a patient leaves, so they would give the outcome away.
    """
    heard = is_exactly("morning_endstatus", config.completed_status) | is_exactly("afternoon_endstatus", config.completed_status)
    dialled = F.col("actual_call")
    history = calls.groupBy("pid").agg(
        F.lit(1.0).alias("listed"), F.count_if(F.col("call_type") == "drop").alias("n_missed"),
        (F.count_if(F.col("call_type") == "drop") / F.count("*")).alias("missed_share"),
        (F.count_if(dialled) / F.count("*")).alias("dialled_share"),
        (F.count_if(dialled & heard) / F.nullif(F.count_if(dialled), F.lit(0))).alias("heard_share"),
    )
    enrolled = enrolments.groupBy("pid").agg((F.max("enr_week").between(32, config.n_weeks)).cast("double").alias("enrolled_late"))
    assigned = assignments.groupBy("pid").agg(F.max("receivecalls").cast("double").alias("assigned"))
    people = patients.select(
        "pid", "site", "status", F.coalesce(in_care(), F.lit(False)).alias("in_care"), F.col("b_phoneconsent").cast("double").alias("consented"),
        allowed_or(site_prefix("site"), config.sites, "elsewhere").alias("site_group"),
        allowed_or("langpref", config.languages, "another").alias("language"), allowed_or("phoneowner", config.owners, "unknown").alias("owner"),
    )
    return people.join(history, "pid", "left").join(enrolled, "pid", "left").join(assigned, "pid", "left").fillna(0, [*SHARES, *FLAGS, "n_missed"])


def dropout_risk(
    patients: DataFrame, enrolments: DataFrame, assignments: DataFrame, calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG
) -> DataFrame:
    """(pid, site, n_missed, missed_share, heard_share, p_dropout) of every patient in care, the likeliest to drop out first.

    The model learns from patients whose stay is over, defaulted against discharged, so nobody is scored by a model that
    saw them. ``p_dropout`` is the chance that a stay like this one ends in dropout. It is null if the records do not hold
    both endings.
    """
    rows = risk_features(patients, enrolments, assignments, calls, config)
    ended = rows.where(F.col("status").isin("defaulted", "discharged")).withColumn("label", (F.col("status") == "defaulted").cast("double"))
    current = rows.where("in_care")
    shown = ["pid", "site", "n_missed", "missed_share", "heard_share"]
    if ended.select("label").distinct().count() < 2:
        return current.select(*shown, F.lit(None).cast("double").alias("p_dropout"))
    numbers, vectors = [f"{k}_number" for k in KINDS], [f"{k}_vector" for k in KINDS]
    model = Pipeline(stages=[
        StringIndexer(inputCols=KINDS, outputCols=numbers, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=[*SHARES, *FLAGS, *vectors], outputCol="features"),
        LogisticRegression(regParam=0.01),
    ]).fit(ended)
    scored = model.transform(current).select(*shown, vector_to_array("probability")[1].alias("p_dropout"))
    return scored.orderBy(F.desc("p_dropout"), "pid")

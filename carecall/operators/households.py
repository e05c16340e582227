"""Households: patients linked, directly or through others, by a shared phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig
from carecall.functions.text import normalize_phone
from carecall.operators.components import connected_components


def phone_links(patients: DataFrame, calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (pid, phone) links: the snapshot's normalised phone and every ledger phone of the pid.

    The placeholder and the empty phone link nobody.
    """
    snap = patients.where(F.col("phone").isNotNull()).select(
        "pid", normalize_phone("phone", config.dial_prefix).alias("phone")
    )
    ledger = calls.select("pid", "phone").where(F.col("phone").isNotNull())
    return (
        snap.unionByName(ledger)
        .where(~F.col("phone").isin(*config.non_linking_phones))
        .distinct()
    )


def connected_labels(links: DataFrame) -> DataFrame:
    """(pid, label) with label = the smallest pid reachable through shared phones.

    Pids and phones are the nodes of one graph. A letter before each keeps
    them apart and orders pids first, so a component's smallest node is a
    pid. Phones with a single pid are dropped, since they link nothing.
    """
    per_phone = links.groupBy("phone").agg(F.count(F.lit(1)).alias("n"))
    shared = links.join(per_phone.where(F.col("n") > 1).select("phone"), "phone", "left_semi")
    edges = shared.select(F.concat(F.lit("a"), "pid").alias("a"), F.concat(F.lit("b"), "phone").alias("b"))
    found = connected_components(links.sparkSession, edges)
    return found.where(F.col("node").startswith("a")).select(
        F.expr("substring(node, 2)").alias("pid"), F.expr("substring(component, 2)").alias("label")
    )


def household_clusters(patients: DataFrame, calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pid (snapshot or ledger): the household's smallest pid and the household size."""
    links = phone_links(patients, calls, config)
    labels = connected_labels(links)
    nodes = patients.select("pid").unionByName(calls.select("pid")).distinct()
    j = nodes.join(labels, "pid", "left").select("pid", F.coalesce("label", "pid").alias("cluster_id"))
    sizes = j.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return j.join(sizes, "cluster_id").select("pid", "cluster_id", "cluster_size")

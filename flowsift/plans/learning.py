"""Learned detectors: flow classes, host clusters, volume anomalies, infected hosts.

Training data comes from the labelled archive, scoring data from the raw
capture lines, so every model is checked against traffic it has not seen.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.times import file_hour, start_hour
from flowsift.operators import line_metrics, models, records
from flowsift.session import stored_once
from flowsift.sources.tables import capture_lines, flow_archive

HOME_PREFIX = "10."


def flow_label_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a flow-class model on labelled archive rows; predict every usable capture line."""
    train = (
        models.flow_features(flow_archive(spark, tables_dir))
        .withColumn("label_class", models.label_class(F.col("Label")))
        .where(F.col("label_class").isNotNull())
    )
    model = models.fit_flow_classifier(train)
    lines = models.flow_features(records.parse_flows(capture_lines(spark, tables_dir)))
    return models.predict_flow_classes(model, lines).select("source_file", "line_no", "predicted_class", "score")


def host_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Cluster source hosts by traffic profile; scanners and infected hosts separate out.

    Returns each host's profile, its cluster, its distance to the cluster
    centre and the cluster's size.
    """
    profiles = stored_once(models.host_profiles(flow_archive(spark, tables_dir)), "host-profiles")
    clustered = models.cluster_hosts(profiles, k=k)
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster").select(
        "ip", "cluster", "cluster_size", "distance", "n_flows", "n_targets", "n_ports",
        "failed_share", "smb_rdp_share",
    )


def archive_hourly_series(flows: DataFrame, home: str = HOME_PREFIX) -> DataFrame:
    """The six SMB/RDP hourly series computed from archive rows."""
    ts = start_hour(F.col("StartTime"))
    s, d = F.col("SrcAddr").startswith(home), F.col("DstAddr").startswith(home)
    dirs = F.array_compact(F.array(F.when(s, F.lit("from")), F.when(d, F.lit("to")), F.when(s & d, F.lit("both"))))
    return (
        flows.where(F.col("Dport").isin("445", "3389"))
        .select(F.col("Dport").alias("port"), ts.alias("hour"), dirs.alias("dirs"))
        .where(F.col("hour").isNotNull())
        .select("port", F.explode("dirs").alias("direction"), "hour")
        .groupBy("port", "direction", "hour")
        .agg(F.count(F.lit(1)).alias("n_flows"))
    )


def hourly_volume_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Flag capture hours whose SMB/RDP volume departs from the archive's normal level.

    The baseline of each (port, direction) series is the mean and standard
    deviation of its hourly count over every hour of the archive's span
    (hours without flows count as zero).  Each hour of the capture lines'
    series gets a z-score, and so does an hour that has a capture file but no
    flows of a series; ``is_anomaly`` marks |z| above ``threshold``.
    """
    hist = archive_hourly_series(flow_archive(spark, tables_dir))
    span = hist.agg(
        (F.timestamp_diff("HOUR", F.min("hour"), F.max("hour")) + 1).cast("double").alias("n_hours")
    ).first()
    n = F.lit(span["n_hours"] or 1.0)
    baseline = (
        hist.groupBy("port", "direction")
        .agg(F.sum("n_flows").alias("s1"), F.sum(F.col("n_flows") * F.col("n_flows")).alias("s2"))
        .withColumn("n_hours", n)
        .select(
            "port",
            "direction",
            (F.col("s1") / F.col("n_hours")).alias("baseline_mean"),
            F.sqrt(F.greatest(F.col("s2") / F.col("n_hours") - F.pow(F.col("s1") / F.col("n_hours"), 2), F.lit(0.0)))
            .alias("baseline_std"),
        )
    )
    lines = capture_lines(spark, tables_dir)
    series = F.array(*[F.struct(F.lit(p).alias("port"), F.lit(d).alias("direction"))
                       for p in line_metrics.SMB_RDP_PORTS for d in ("from", "to", "both")])
    hours = lines.select(file_hour(F.col("source_file")).alias("hour")).distinct().where(F.col("hour").isNotNull())
    silence = hours.select(F.inline(series), "hour", F.lit(0).cast("long").alias("n_flows"))
    counted = line_metrics.smb_rdp_hourly_series(lines).unionByName(silence)
    current = counted.groupBy("port", "direction", "hour").agg(F.sum("n_flows").alias("n_flows"))
    z = (F.col("n_flows") - F.col("baseline_mean")) / F.greatest(F.col("baseline_std"), F.lit(1.0))
    return (
        current.join(F.broadcast(baseline), ["port", "direction"], "left")
        .withColumn("z_score", z)
        .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(True)))
        .select("port", "direction", "hour", "n_flows", "baseline_mean", "baseline_std", "z_score", "is_anomaly")
    )


def home_profiles(flows: DataFrame, home: str) -> DataFrame:
    """Profiles of all home hosts, those that only receive flows included."""
    return stored_once(models.with_silent_hosts(models.host_profiles(flows, home), flows, home), "home-profiles")


def infected_host_detection(spark: SparkSession, tables_dir: str, home: str = HOME_PREFIX) -> DataFrame:
    """Score every home host of the capture lines for infected behaviour.

    A home host of the archive is labelled infected when any of its flows
    carries an infected ground-truth label; a logistic regression on host
    profiles learns that, then scores the profiles built from the capture
    lines (whose labels are not used).
    """
    archive = flow_archive(spark, tables_dir)
    truth = (
        archive.where(F.col("SrcAddr").startswith(home))
        .groupBy(F.col("SrcAddr").alias("ip"))
        .agg(F.max(F.coalesce(F.col("Label").startswith("flow=from-infected"), F.lit(False)).cast("double"))
             .alias("is_infected_label"))
    )
    train = home_profiles(archive, home).join(truth, "ip", "left").fillna(0.0, ["is_infected_label"])
    model = models.fit_host_scorer(train)
    lines = records.parse_flows(capture_lines(spark, tables_dir))
    scored = model.transform(home_profiles(lines, home))
    return scored.select(
        "ip",
        "n_flows",
        "n_targets",
        "n_ports",
        "failed_share",
        F.get(vector_to_array("probability"), 1).alias("score"),
        (F.get(vector_to_array("probability"), 1) >= 0.5).alias("is_infected"),
    )

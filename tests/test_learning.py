"""Learned detectors: held-out quality and sanity of the open-ended outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsift.operators import models, records
from flowsift.plans import learning
from flowsift.sources.tables import capture_lines
from tests.conftest import data_dir


def test_flow_classifier_macro_f1(spark, tables_dir):
    pred = learning.flow_label_classifier(spark, tables_dir)
    truth = records.parse_flows(capture_lines(spark, tables_dir)).select(
        "source_file", "line_no", models.label_class(F.col("Label")).alias("label_class")
    )
    joined = pred.join(truth, ["source_file", "line_no"])
    assert joined.count() == truth.count() == pred.count()
    assert models.macro_f1(joined) >= 0.85
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_host_clusters_cover_each_host_once(spark, tables_dir):
    out = learning.host_behavior_clusters(spark, tables_dir)
    assert out.count() == out.select("ip").distinct().count() > 0


def test_scanner_scores_highest(spark, tables_dir):
    scores = learning.infected_host_detection(spark, tables_dir).orderBy(F.col("score").desc()).limit(3).collect()
    assert "10.32.7.13" in {r["ip"] for r in scores}


def test_anomalies_have_baselines(spark, tables_dir):
    out = learning.hourly_volume_anomalies(spark, tables_dir)
    assert out.where(F.col("baseline_mean").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_open_ended_jobs_run_on_small_and_odd_tables(spark, folder):
    tables_dir = data_dir(folder)
    for job in (learning.host_behavior_clusters, learning.infected_host_detection, learning.hourly_volume_anomalies):
        out = job(spark, tables_dir)
        assert out.count() >= 0
    clusters = learning.host_behavior_clusters(spark, tables_dir)
    assert clusters.count() == clusters.select("ip").distinct().count()

"""Ingest, staging and archive writes: contents, encryption at rest, reruns."""

from __future__ import annotations

import os
import tempfile
from flowsift.sources.tables import capture_lines

# Made-up key for the test.
KEY = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"


def test_empty_export_writes_no_parts(spark):
    from flowsift.sinks import writers

    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "empty")
    writers.export_csv(spark.createDataFrame([], "a string"), out, header=True)
    assert os.path.isdir(out) and not [f for f in os.listdir(out) if f.startswith("part-")]

"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 12_000
_TASKS = 8


def fold(doc_id: str, folds: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> DataFrame:
    """(doc_id, text, label) of at most ``bound`` documents, the same ones on every run.

    ``labels`` has (doc_id, label); rows with a null in either are left out, and
    one label counts for each document.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def sample_features(sample: DataFrame, features: Callable, schema: str) -> pd.DataFrame:
    """What ``features`` (an Arrow batch function) makes of a bounded sample, in a stable order."""
    return sample.repartition(_TASKS).mapInArrow(features, schema).toPandas().sort_values("doc_id", kind="stable", ignore_index=True)

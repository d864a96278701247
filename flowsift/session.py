"""Session settings and shared work folders.

Jobs that write intermediate or output tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``, one fresh sub-folder per run, so
no job ever depends on a machine-local temporary folder.  Only a local session
(a laptop or a test) may go without the setting; :func:`ensure_checkpoint_dir`
then picks a local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Session settings every job in this package expects.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keeps literal AES keys out of plan strings shown by explain().
    "spark.sql.redaction.string.regex": r"(?i)\b(0x)?[0-9a-f]{32,64}\b",
}

# Conf entry a deployment may set to supply the payload key.
PAYLOAD_KEY_CONF = "spark.flowsift.payload.secret"
# Conf entry naming the stored watchlist that additions go to and searches read.
WATCHLIST_CONF = "spark.flowsift.watchlist.table"


def build_session(master: str | None = None, app_name: str = "flowsift", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session that names none gets a local one."""
    root = checkpoint_root(spark)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="flowsift-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "flowsift-runs", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to a run folder and read back, for results that are used more than once."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def payload_key(spark: SparkSession, key: str | None = None, lasting: bool = False) -> str:
    """The AES key for payloads: the caller's, else the deployment's, else a fresh one.

    A fresh key is 32 hex characters (AES-256) that nobody keeps, so an output
    meant to last (``lasting``) is refused without a key.
    """
    key = key or spark.conf.get(PAYLOAD_KEY_CONF, None)
    if not key and lasting:
        raise ValueError(f"payloads stored for later need a key: pass one or set {PAYLOAD_KEY_CONF}")
    return key or uuid.uuid4().hex


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, for jobs that run Python there.

    The archive is served from the caller's machine by Spark itself; once per application.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="flowsift-code-"), "flowsift.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)

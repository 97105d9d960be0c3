"""Session helpers: where jobs may write, and the settings they expect."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, commit logs and streaming checkpoints below it, so that
    they survive the loss of an executor and are visible to every node. When the
    setting is missing, a local session (tests, notebooks) gets a fresh folder of its
    own; any other session must be configured, because a machine-local folder is
    not shared by a cluster.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starledger-"))
    return context.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """Stable folder of one job, for what it keeps from run to run."""
    return os.path.join(shared_dir(spark), "starledger", job)


def source_dir_key(source_dir: str) -> str:
    """A short name for one source, to keep what is derived from it apart from the rest."""
    return hashlib.sha256(source_dir.encode()).hexdigest()[:16]


def version_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """A new folder for the outputs of one run of ``job`` over ``source_dir``.

    Runs never write over each other, so results returned earlier stay readable. The names sort
    by time: the last one of a source holds its latest outputs, and older ones may be deleted.
    """
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(job_dir(spark, job), source_dir_key(source_dir), f"{now}-{uuid.uuid4().hex[:8]}")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, never reused folder below the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "starledger-scratch", job, uuid.uuid4().hex)

"""Shared plumbing of the named jobs: table loading, work folders, keys."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from masquerade.functions.fakes import Vocabulary

KEY_CONF, KEY_ENV = "spark.masquerade.secret", "MASQUERADE_KEY"
"""Session setting, and environment variable, holding the pseudonymization key.

Spark redacts settings whose names contain ``secret`` from logs."""

NEXT_KEY_CONF, NEXT_KEY_ENV = "spark.masquerade.secret.next", "MASQUERADE_NEXT_KEY"
"""The same for the key that a rotation moves to."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _key(spark: SparkSession, setting: str, variable: str) -> str:
    key = spark.conf.get(setting, None) or os.environ.get(variable)
    if not key:
        raise RuntimeError(f"no key: set {setting} or the environment variable {variable}")
    return key


def job_key(spark: SparkSession) -> str:
    """The key that fakes are made with; without one a job refuses to run."""
    return _key(spark, KEY_CONF, KEY_ENV)


def next_key(spark: SparkSession) -> str:
    """The key of a rotation, which must not follow from the old one."""
    key = _key(spark, NEXT_KEY_CONF, NEXT_KEY_ENV)
    if key == job_key(spark):
        raise RuntimeError("the next key equals the current one")
    return key


def vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    return Vocabulary.from_table(read_table(spark, folder, "fake_vocab"))


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the session's checkpoint folder for a job's outputs.

    The checkpoint folder is the shared location the cluster names for
    intermediate data; every call gets a fresh sub-folder, so concurrent runs
    never overwrite each other.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return f"{root.rstrip('/')}/masquerade-{label}-{uuid.uuid4().hex[:12]}"

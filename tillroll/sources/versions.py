"""Append-only stores: each saved model gets a new folder and a row in the store's version table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.session import read_if_present


def new_version_folder(store: str) -> str:
    """A folder of the store that nothing has been written to."""
    return f"{store.rstrip('/')}/{uuid.uuid4().hex}"


def add_version(spark: SparkSession, store: str, folder: str) -> None:
    """Make ``folder``, written in full, the latest version; earlier ones stay."""
    version = spark.createDataFrame([(dt.datetime.now(), folder)], "saved_at timestamp_ntz, folder string")
    version.write.mode("append").parquet(f"{store.rstrip('/')}/versions")


def latest_version(spark: SparkSession, store: str) -> str | None:
    """Folder of the latest version, or None if the store has none."""
    versions = read_if_present(spark, f"{store.rstrip('/')}/versions")
    if versions is None:
        return None
    latest = versions.orderBy(F.col("saved_at").desc(), F.col("folder").desc()).first()
    return latest.folder if latest else None

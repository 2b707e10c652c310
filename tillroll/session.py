"""Spark session settings and shared storage locations.

Jobs that cut lineage (checkpoints) or write tables need a folder that every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session, never invented. Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings that suit this workload: adaptive execution re-plans joins and
# partition counts at run time, and splits skewed partitions (one wholesale
# account and one country dominate the lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed slices and intermediates are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and job output.

    Uses the SparkContext's checkpoint folder, else ``spark.checkpoint.dir``.
    A local-mode session with neither gets a new temporary folder; any other
    session without one is an error, because a machine-local folder is not
    visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach "
        "(for example on HDFS or object storage)."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_dir(spark)


def new_output_dir(spark: SparkSession, job: str, parent: str | None = None) -> str:
    """Return a new, unique folder for one job run.

    Under ``parent`` when given, else under the shared folder. Jobs write (and
    overwrite) only inside the folder they get here, so a run never replaces
    anything that was at a caller's path before it started.
    """
    base = parent.rstrip("/") if parent else f"{shared_dir(spark).rstrip('/')}/tillroll-output"
    return f"{base}/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """Return a fixed folder under the shared folder, such as a model store.

    Based on the configured ``spark.checkpoint.dir`` itself, not the
    SparkContext's checkpoint folder (which adds a new random subfolder per
    application), so later sessions find what earlier ones stored.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    base = (configured or shared_dir(spark)).rstrip("/")
    return "/".join([base, "tillroll-store", *parts])


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Hand rows to Python in batches of about ``size`` bytes for what runs inside the block.

    By default a batch holds 10,000 rows, which for long texts takes tens of
    megabytes in Spark and again in Python, for each task that is running.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_if_present(spark: SparkSession, path: str, schema=None):
    """The Parquet table at ``path``, or None if nothing is stored there; other errors are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    Used where a job reads the same intermediate result several times (the
    main aggregate plus scalar subqueries, or a small table joined back): the
    plan is computed once, and the reads that follow are plain scans with
    short lineage, so a lost executor costs a re-read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

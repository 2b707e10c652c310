"""Incremental cleaning of arriving invoice lines with Structured Streaming.

Each micro-batch goes through ``foreachBatch``:

1. The batch is cleaned exactly as the batch job does (filters, derived
   columns, one copy of equal lines within the batch).
2. Lines already stored by earlier committed batches are removed. Hashes tell
   which may be, and these are compared on all eight columns, nulls equal.
   Equal lines share their invoice time, hence their month, so only the stored
   months that occur in the batch are read (partition pruning on ``year_month``).
3. The new lines are appended under a fresh attempt id, and the summary tables
   are brought up to date with them; once every write has succeeded, one row
   (batch_id, attempt) is appended to a commit table.

Readers keep, per batch, only its latest committed attempt. A batch that Spark
replays after a failure therefore writes a new attempt and commits it, and the
older attempt is ignored: nothing is ever overwritten or deleted, restarts
neither lose nor repeat rows, and no row is dropped for arriving late. The
stored table itself is the deduplication state, so there is no state store
that grows with every distinct line.

Summary tables hold their current rows, not changes to be added up on reading:

- Monthly revenue: each batch adds its sums to the table that the batch before
  left and publishes the outcome, one row per month.
- Customer metrics: customers are dealt to buckets by hash. A batch merges its
  customers into the buckets they belong to and publishes these anew; the
  commit names them, so a reader opens just the latest files of each bucket.
  Which invoices a customer already had is kept per bucket as well.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import CLEAN_COLUMNS, clean_lines, lines_not_in
from tillroll.session import read_if_present
from tillroll.sources.tables import INVOICE_LINE_SCHEMA, LINE_COLUMNS

log = logging.getLogger(__name__)

CUSTOMER_BUCKETS = 64

# Stored clean lines: the clean columns plus the batch and attempt that added them.
STORED_LINE_SCHEMA = T.StructType(
    INVOICE_LINE_SCHEMA.fields
    + [
        T.StructField("total_amount", T.DecimalType(33, 3)),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)
_MONTHLY_SCHEMA = "year_month string, revenue decimal(38,3)"
_CUSTOMER_SCHEMA = (
    "customer_id long, frequency long, monetary decimal(38,3), first_purchase timestamp_ntz, last_purchase timestamp_ntz"
)
_INVOICE_SCHEMA = "customer_id long, invoice_no string, bucket int, batch_id long, attempt string"
_COMMIT_SCHEMA = "batch_id long, attempt string, committed_at timestamp_ntz, buckets array<int>"


def _append(df: DataFrame, path: str, partitions: list[str], schema, batch_id: int, attempt: str) -> DataFrame:
    """Append ``df`` as one attempt at a batch, and return it as stored.

    Readers of a new part of the table use the stored rows: Spark computes a
    cached DataFrame again once a table that it reads has grown.
    """
    part = df.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
    part.write.mode("append").partitionBy(*partitions, "batch_id", "attempt").parquet(path)
    stored = df.sparkSession.read.schema(schema).parquet(path)
    return stored.where((F.col("batch_id") == batch_id) & (F.col("attempt") == attempt))


def committed_attempts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The latest committed attempt of each batch, with the customer buckets it published (one row per batch)."""
    commits = read_if_present(spark, f"{out_dir.rstrip('/')}/commits", _COMMIT_SCHEMA)
    if commits is None:
        return None
    latest = F.max_by(F.struct("attempt", "buckets"), F.struct("committed_at", "attempt"))
    return commits.groupBy("batch_id").agg(latest.alias("latest")).select("batch_id", "latest.*")


def _committed(spark: SparkSession, out_dir: str, path: str, schema) -> DataFrame | None:
    stored = read_if_present(spark, path, schema)
    attempts = committed_attempts(spark, out_dir)
    if stored is None or attempts is None:
        return None
    return stored.join(attempts, ["batch_id", "attempt"], "left_semi")


def _published_months(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The monthly table as the last committed batch left it, or the last one ahead of batch ``before``."""
    attempts = committed_attempts(spark, out_dir)
    last = None
    if attempts is not None:
        if before is not None:
            attempts = attempts.where(F.col("batch_id") < before)
        last = attempts.orderBy(F.desc("batch_id")).first()
    if last is None:
        return spark.createDataFrame([], _MONTHLY_SCHEMA)
    return spark.read.schema(_MONTHLY_SCHEMA).parquet(f"{out_dir}/monthly_revenue/{last.attempt}")


def _published_customers(
    spark: SparkSession, out_dir: str, before: int | None = None, buckets: list[int] | None = None
) -> DataFrame:
    """The latest published rows of every customer bucket, or of ``buckets``, ahead of batch ``before``."""
    attempts = committed_attempts(spark, out_dir)
    paths = []
    if attempts is not None:
        if before is not None:
            attempts = attempts.where(F.col("batch_id") < before)
        held = attempts.select("batch_id", "attempt", F.explode("buckets").alias("bucket"))
        if buckets is not None:
            held = held.where(F.col("bucket").isin(buckets))
        # One row per bucket.
        latest = held.groupBy("bucket").agg(F.max_by("attempt", "batch_id").alias("attempt")).collect()
        paths = [f"{out_dir}/customer_metrics/{r.attempt}/bucket={r.bucket}" for r in latest]
    if not paths:
        return spark.createDataFrame([], _CUSTOMER_SCHEMA)
    return spark.read.schema(_CUSTOMER_SCHEMA).parquet(*paths)


class InvoiceLineSink:
    """A ``foreachBatch`` function that appends new clean lines and updates the summary tables."""

    def __init__(self, out_dir: str, monthly: bool = False, customers: bool = False, buckets: int = CUSTOMER_BUCKETS):
        self.out_dir = out_dir.rstrip("/")
        self.monthly = monthly
        self.customers = customers
        self.buckets = buckets

    @property
    def lines_path(self) -> str:
        return f"{self.out_dir}/clean_lines"

    def _earlier(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        stored = _committed(spark, self.out_dir, self.lines_path, STORED_LINE_SCHEMA)
        return None if stored is None else stored.where(F.col("batch_id") < F.lit(batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = uuid.uuid4().hex
        new = clean_lines(batch.select(*LINE_COLUMNS)).persist()
        try:
            # Months present in the batch: at most one per calendar month.
            months = [r[0] for r in new.select("year_month").distinct().collect()]
            earlier = self._earlier(spark, batch_id)
            fresh = new
            if earlier is not None:
                in_months = F.col("year_month").isin([m for m in months if m is not None])
                if None in months:
                    in_months = in_months | F.col("year_month").isNull()
                fresh = lines_not_in(new, earlier.where(in_months))
            fresh = _append(fresh, self.lines_path, ["year_month"], STORED_LINE_SCHEMA, batch_id, attempt)
            if self.monthly:
                self._publish_months(fresh, batch_id, attempt)
            buckets = self._publish_customers(fresh, batch_id, attempt) if self.customers else []
            commit = spark.createDataFrame([(batch_id, attempt, dt.datetime.now(), buckets)], _COMMIT_SCHEMA)
            commit.write.mode("append").parquet(f"{self.out_dir}/commits")
        finally:
            new.unpersist()

    def _publish_months(self, fresh: DataFrame, batch_id: int, attempt: str) -> None:
        sums = fresh.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(F.sum("total_amount").alias("revenue"))
        months = _published_months(fresh.sparkSession, self.out_dir, before=batch_id).unionByName(sums)
        months = months.groupBy("year_month").agg(F.sum("revenue").cast("decimal(38,3)").alias("revenue"))
        months.write.parquet(f"{self.out_dir}/monthly_revenue/{attempt}")

    def _publish_customers(self, fresh: DataFrame, batch_id: int, attempt: str) -> list[int]:
        """Merge the batch into its customers' buckets and return these buckets."""
        spark = fresh.sparkSession
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in fresh.select(bucket).distinct().collect()]
        invoices = fresh.where(F.col("invoice_no").isNotNull()).select("customer_id", "invoice_no").distinct()
        known = _committed(spark, self.out_dir, f"{self.out_dir}/customer_invoices", _INVOICE_SCHEMA)
        if known is not None:
            known = known.where((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched))
            invoices = invoices.join(known, ["customer_id", "invoice_no"], "left_anti")
        invoices = invoices.withColumn("bucket", bucket)
        invoices = _append(invoices, f"{self.out_dir}/customer_invoices", ["bucket"], _INVOICE_SCHEMA, batch_id, attempt)
        no_date = F.lit(None).cast("timestamp_ntz")
        date = F.col("invoice_date")
        changes = fresh.select(
            "customer_id", F.lit(0).alias("frequency"), F.col("total_amount").alias("monetary"),
            date.alias("first_purchase"), date.alias("last_purchase"),
        )
        added = invoices.select(
            "customer_id", F.lit(1).alias("frequency"), F.lit(0).alias("monetary"),
            no_date.alias("first_purchase"), no_date.alias("last_purchase"),
        )
        current = _published_customers(spark, self.out_dir, before=batch_id, buckets=touched)
        merged = current.unionByName(changes).unionByName(added).groupBy("customer_id").agg(
            F.sum("frequency").alias("frequency"),
            F.sum("monetary").cast("decimal(38,3)").alias("monetary"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
        merged.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(f"{self.out_dir}/customer_metrics/{attempt}")
        return touched


def invoice_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines arriving as Parquet files in a folder, oldest first; by default a batch takes all that have arrived."""
    reader = spark.readStream.schema(INVOICE_LINE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_ingest(
    source: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    monthly: bool = False,
    customers: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the cleaning stream; progress is kept in ``checkpoint_dir``."""
    sink: Callable[[DataFrame, int], None] = InvoiceLineSink(out_dir, monthly=monthly, customers=customers)
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def clean_lines_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The appended clean lines of committed batches, in the batch job's columns."""
    out = out_dir.rstrip("/")
    return _committed(spark, out, f"{out}/clean_lines", STORED_LINE_SCHEMA).select(*CLEAN_COLUMNS)


def monthly_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue per month, one row per month that has sales, as of the last committed batch."""
    return _published_months(spark, out_dir.rstrip("/"))


def customer_metrics_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Purchase metrics, one row per customer, as of the last committed batch."""
    return _published_customers(spark, out_dir.rstrip("/"))

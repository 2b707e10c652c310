"""Readers for the Parquet tables the jobs work on.

A folder of tables holds one ``<name>.parquet`` per table. Readers select and
cast the columns a job needs, by name, and fail early naming any that are
missing, so that a renamed export column surfaces as a clear error and the
Parquet scan reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight columns of an invoice line, in their canonical order and types.
INVOICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)
LINE_COLUMNS = [f.name for f in INVOICE_LINE_SCHEMA.fields]

CHURN_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("churn_prob", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("model_tag", T.StringType()),
    ]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(12, 2)),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("z_log_recency", T.DoubleType()),
        T.StructField("z_log_frequency", T.DoubleType()),
        T.StructField("z_log_monetary", T.DoubleType()),
    ]
)

LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw", T.BinaryType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    Raises ``ValueError`` listing every missing column.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with a schema, conform it to that schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return conform(df, schema) if schema is not None else df


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines with the eight canonical columns."""
    return read_table(spark, tables_dir, "invoice_lines", INVOICE_LINE_SCHEMA)


def line_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines of nightly deliveries, where a line may arrive late or twice."""
    return read_table(spark, tables_dir, "line_arrivals", INVOICE_LINE_SCHEMA)


def churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored churn probabilities, one row per customer and scoring run."""
    return read_table(spark, tables_dir, "churn_scores", CHURN_SCORE_SCHEMA)


def scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if customers entered for scoring."""
    return read_table(spark, tables_dir, "scenarios", SCENARIO_SCHEMA)


def centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cluster centres in standardised log-RFM space."""
    return read_table(spark, tables_dir, "centroids", CENTROID_SCHEMA)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines of delivered CSV exports."""
    return read_table(spark, tables_dir, "landed_files", LANDED_FILE_SCHEMA)

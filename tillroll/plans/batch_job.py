"""The whole batch job: clean lines, customer table, clusters, churn model, run summary.

Each stage writes its result under one output folder and the next stage reads
that written table, so lineage stays short and a failed stage can be rerun from
the last written table. Time per step is logged.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, rfm
from tillroll.plans import churn as churn_jobs
from tillroll.plans.clusters import cluster_customers
from tillroll.plans.cleaning import log_funnel, write_clean_lines
from tillroll.session import new_output_dir
from tillroll.sources.csv_files import write_csv
from tillroll.sources.tables import invoice_lines

log = logging.getLogger(__name__)


class _Step:
    def __init__(self, name: str):
        self.name = name

    def __enter__(self):
        self.start = time.perf_counter()
        log.info("step %s: start", self.name)
        return self

    def __exit__(self, *exc):
        log.info("step %s: %.1f s", self.name, time.perf_counter() - self.start)
        return False


def end_to_end_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stage, write each result and return the one-row run summary."""
    out = new_output_dir(spark, "end_to_end_run", out_dir)
    with _Step("clean"):
        raw = invoice_lines(spark, tables_dir)
        clean = write_clean_lines(cleaning.clean_lines(raw), out)
        log_funnel(cleaning.cleaning_funnel_from_clean(raw, clean))
    with _Step("customers"):
        rfm.build_rfm_table(clean).write.mode("overwrite").parquet(f"{out}/customers")
        customers = spark.read.parquet(f"{out}/customers")
        write_csv(customers, f"{out}/customers_csv")
    with _Step("clusters"):
        clustered = cluster_customers(spark, tables_dir, out_dir=f"{out}/clusters", customers=customers)
        n_clusters = clustered.agg(F.count_distinct("cluster")).first()[0]
    with _Step("churn model"):
        model = churn_jobs.summary_frame(spark, churn_jobs.train_and_evaluate(spark, tables_dir, customers=customers)).first()
    with _Step("summary"):
        lines = clean.agg(F.count(F.lit(1)).alias("clean_rows"), F.sum("total_amount").cast("decimal(38,3)").alias("revenue"))
        people = customers.agg(
            F.count(F.lit(1)).alias("customers"), (F.avg(F.col("churn").cast("double")) * F.lit(100.0)).alias("churn_pct")
        )
        summary = lines.select(
            "clean_rows",
            people.select("customers").scalar().alias("customers"),
            "revenue",
            people.select("churn_pct").scalar().alias("churn_pct"),
            F.lit(int(n_clusters)).cast("int").alias("n_clusters"),
            F.lit(model.roc_auc).cast("double").alias("roc_auc"),
            F.lit(model.average_precision).cast("double").alias("average_precision"),
        )
        summary.write.mode("overwrite").parquet(f"{out}/run_summary")
        return spark.read.parquet(f"{out}/run_summary")

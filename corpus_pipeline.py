"""From raw documents to packed training sequences: the corpus jobs in order.

Each stage takes the session, what the stage before it kept, and the folder of
tables. Stages are written to the shared folder and read again, so that a later
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, language_id, packing, personal_data, simhash_dedup
from tillroll.llm.tables import read_table
from tillroll.session import new_output_dir, small_batches

STAGES = [
    ("language", language_id.keep_identified),
    ("near duplicates", simhash_dedup.keep_one_of_each_group),
    ("benchmark leaks", decontamination.drop_leaks),
    ("personal data", personal_data.redact_documents),
    ("packing", packing.pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all documents and return where each piece of them is packed."""
    out = new_output_dir(spark, "corpus")
    kept = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage{number}"
        with small_batches(spark):
            stage(spark, kept, tables_dir).write.parquet(path)
        kept = spark.read.parquet(path)
    return kept

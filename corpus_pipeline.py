"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes boilerplate lines, drops near duplicates, redacts credentials and packs
the result, in that order. Each stage takes the session, the previous stage's output and the input table
directory. Every stage except packing preserves its input columns.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from rollwatch.llm.batches import use_small_batches
from rollwatch.llm.credentials import redact_credentials
from rollwatch.llm.jaccard import drop_near_duplicates
from rollwatch.llm.line_templates import drop_recurring_lines
from rollwatch.llm.packing import cut_into_pieces, pack_pieces
from rollwatch.llm.queries import train_toxicity_model
from rollwatch.llm.tables import read_documents
from rollwatch.session import build_session
from rollwatch.staging import new_staging_path


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Empty documents are kept."""
    use_small_batches(spark)
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents left blank. Documents that were already empty are kept."""
    cleaned = drop_recurring_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    filtered = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return _recompute_n_chars(
        filtered.select("others.*", "text").to(docs.schema.toNullable())
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest ID in each group. Documents with no words are always kept."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped, and null text stays null."""
    use_small_batches(spark)
    return _recompute_n_chars(redact_credentials(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and sequence position. Null text becomes an end token."""
    use_small_batches(spark)
    return pack_pieces(cut_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage writes Parquet to a new subdirectory of ``output``, which the next stage reads.
    ``output`` defaults to a new path in the shared staging directory.
    """
    output = output or new_staging_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)

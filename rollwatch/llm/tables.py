"""Readers for the corpus tables, each a Parquet file or directory named ``<table>.parquet`` under a common root."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.paths import size_in_bytes

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# A Parquet file in this size range is worth parallelising, but may be a single row group read by a single task.
_SINGLE_ROW_GROUP_BYTES = range(1 << 20, 128 << 20)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table with its predefined schema."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file across all cores. Spark splits larger tables itself."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    files = docs.inputFiles()
    if (
        len(files) == 1
        and size_in_bytes(spark, f"{corpus_dir}/documents.parquet")
        in _SINGLE_ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs

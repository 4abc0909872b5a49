"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rollwatch.llm.batches import use_small_batches
from rollwatch.llm.credentials import STRONG_DETECTORS, WEAK_DETECTORS, find_credentials
from rollwatch.llm.jaccard import near_duplicate_groups
from rollwatch.llm.line_templates import drop_recurring_lines
from rollwatch.llm.lm_scoring import score_documents
from rollwatch.llm.neighbours import nearest_neighbours
from rollwatch.llm.packing import cut_into_pieces, pack_pieces
from rollwatch.llm.pieces import encode_pieces
from rollwatch.llm.tables import read_corpus_table, read_documents
from rollwatch.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from rollwatch.llm.url_rules import apply_url_rules
from rollwatch.llm.vector_dedup import near_duplicate_vectors

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_documents(spark, sf_dir)
    scored_df = (
        train_toxicity_model(docs, sf_dir)
        .score(docs)
        .withColumn("held_out", _is_label_held_out())
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on ``docs`` using 75% of the labels in ``sf_dir``."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, sf_dir, "labels").filter(
            ~_is_label_held_out()
        ),
    )


def credential_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong-detector matches.

    Strong-detector spans cover the full match, so an assignment's span starts at the variable name.
    """
    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]
    all_kinds = lit([detector.kind for detector in STRONG_DETECTORS + WEAK_DETECTORS])

    def to_output_span(span: Column) -> Column:
        kind = span["kind"]
        start = when(kind.isin(*strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        order = array_position(all_kinds, kind)
        return struct(
            start.alias("start"),
            order.alias("order"),
            kind.alias("kind"),
            span["end"].alias("end"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    credentials_df = find_credentials(read_documents(spark, sf_dir))
    return credentials_df.withColumn(
        "spans", sort_array(transform("spans", to_output_span))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES`` and the rule that determined it."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules).toDF("host", "path", "verdict")
    return apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = encode_pieces(read_documents(spark, sf_dir))
    return encoded_df.select(
        "doc_id", array_size("ids").cast("long").alias("n_ids"), "ids", "round_trip"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token training sequences."""
    pieces = cut_into_pieces(read_documents(spark, sf_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.95) and its group."""
    return near_duplicate_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines matching recurring templates from each document, and count the removed lines."""
    return drop_recurring_lines(read_documents(spark, sf_dir).select("doc_id", "text"))


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard similarity >= 0.75 on five-word shingles)."""
    use_small_batches(spark)
    return near_duplicate_groups(read_documents(spark, sf_dir))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under language models trained on 90% of the documents."""
    use_small_batches(spark, megabytes=8)
    return score_documents(
        read_documents(spark, sf_dir).withColumn("held_out", _fold(10) == 0)
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings.filter(col("vec_id") % 100 == 0), embeddings)


def _is_label_held_out() -> Column:
    return _fold(4) == 2


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds

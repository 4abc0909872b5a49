"""Tests for the corpus queries and pipeline on sample tables, edge-case rows and empty tables."""

import hashlib
import random
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from rollwatch.llm import queries
from rollwatch.llm.definitions import JACCARD_GROUPS_SQL, URL_VERDICTS_SQL
from rollwatch.llm.tables import CORPUS_TABLES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_credentials import expected_strong_spans
from tests.llm.test_lm_scoring import expected_baseline_scores
from tests.llm.test_toxicity import corpus
from tests.llm.test_vectors import find_exact_neighbours
from tests.support import (
    assert_same_rows,
    records,
    read_table_rows,
    collect_sorted_tuples,
)

EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.credential_scan: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.piece_encoding: "doc_id:bigint,n_ids:bigint,ids:array<int>,round_trip:boolean",
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.line_dedup: "doc_id:bigint,text:string,n_dropped:bigint",
    queries.jaccard_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.packed_sequences: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
    corpus_pipeline.run: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids:binary,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint"
    ),
}


def write_corpus(spark, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in CORPUS_TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_corpus_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty, query):
    result_df = query(spark, empty)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.line_dedup],
    ids=lambda query: query.__name__,
)
def test_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample, query, monkeypatch, capsys
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: df.explain() or DataFrameWriter(df)),
    )
    query(spark, sample).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query",
    [queries.packed_sequences, queries.jaccard_groups],
    ids=lambda query: query.__name__,
)
def test_result_is_unchanged_after_executor_loss(spark, sample, query):
    result_df = query(spark, sample)
    rows_before = sorted(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert sorted(result_df.collect()) == rows_before


def test_url_verdicts_match_reference_sql(spark, sample):
    assert_same_rows(
        queries.url_verdicts(spark, sample), run_corpus_sql(URL_VERDICTS_SQL, sample)
    )


def test_unigram_scores_match_reference_implementation(spark, sample):
    docs = read_table_rows(sample, "documents")
    rows = [
        (doc["doc_id"], doc["text"], zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0)
        for doc in docs
    ]
    assert_same_rows(
        queries.language_model_scores(spark, sample).drop("score"),
        expected_baseline_scores(rows),
    )


def test_credential_digests_match_reference_regexes(spark, sample):
    expected = []
    for doc in read_table_rows(sample, "documents"):
        spans = expected_strong_spans(doc["text"] or "", assign_group=0)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc["doc_id"], *counts, digest))
    assert collect_sorted_tuples(
        queries.credential_scan(spark, sample).drop("spans")
    ) == sorted(expected)


def test_credential_assignment_span_covers_name_and_value(spark, tmp_path):
    # All credentials are fake. Each case is (text, spans that need no paired match, all spans).
    cases = [
        ("🙂 Password = 'abcdef' token=short", "assign:2:20", "assign:2:20"),
        ("api_key:" + "0a" * 12, "assign:0:32,hex:8:32", "assign:0:32,hex:8:32"),
        ("user=token:abcdef", "assign:5:17", "assign:5:17,account:5:10"),
        (None, "", ""),
    ]
    documents(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (n, hashlib.sha256(base.encode()).hexdigest(), spans)
        for n, (_, base, spans) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            queries.credential_scan(spark, str(tmp_path)),
            "doc_id",
            "base_sha256",
            "spans",
        )
        == expected
    )


def test_jaccard_groups_match_reference_sql(spark, sample):
    assert_same_rows(
        queries.jaccard_groups(spark, sample),
        run_corpus_sql(JACCARD_GROUPS_SQL, sample),
    )


def test_toxicity_has_high_recall_and_few_false_positives_on_held_out_documents(
    spark, sample
):
    large_sample = str(Path(sample).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_sample, "labels")
    }
    rows = records(queries.toxicity_scores(spark, large_sample))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    predictions = [
        [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == n
        ]
        for n in (0, 1)
    ]
    assert np.mean(predictions[0]) < 0.01 and np.mean(predictions[1]) > 0.9


def test_embedding_neighbours_meet_recall_target(spark, sample):
    large_sample = str(Path(sample).with_name("sf0.1"))
    rows = sorted(
        read_table_rows(large_sample, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    query_indices = [i for i, vec_id in enumerate(ids) if vec_id % 100 == 0]
    expected = {
        (ids[i], ids[j])
        for i in query_indices
        for j in find_exact_neighbours(vectors, i)
    }
    actual = collect_sorted_tuples(
        queries.embedding_neighbours(spark, large_sample), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    long_text = prose(rng, 200)
    bodies = [prose(rng, 30) for _ in range(6)]
    texts = dict(corpus(1, 300)) | dict(enumerate(EDGE_CASE_TEXTS, 400))
    texts |= {
        500 + n: f"{body}\nCopyright {2000 + n} all rights reserved"
        for n, body in enumerate(bodies)
    }
    # Fake password, used only in this test.
    texts[700] = "lo password=madeup123 mi"
    texts |= {
        510: "Copyright 1999 all rights reserved",
        600: long_text,
        601: f"ba {long_text}",
    }
    rows = [
        (n, text, "en", None, len(text or ""))
        for n, text in [*texts.items(), (None, "zan"), (600, long_text)]
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        labels=[(n, 1, int(n % 5 == 0)) for n in range(300)],
    )
    docs_df = with_conflicting_columns(
        corpus_pipeline.read_documents(spark, data_dir),
        "score",
        "n_dropped",
        "others",
        "spans",
    )
    monkeypatch.setattr(corpus_pipeline, "read_documents", lambda *_: docs_df)

    packed_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    stage_docs = [
        {row["doc_id"]: row for row in records(stage_df)} for stage_df in stage_dfs
    ]
    assert set(texts) - set(stage_docs[0]) == set(range(0, 300, 5))
    assert set(stage_docs[0]) - set(stage_docs[1]) == {510}
    assert [stage_docs[1][500 + n]["text"] for n in range(6)] == [
        texts[500],
        *bodies[1:],
    ]
    assert set(stage_docs[1]) - set(stage_docs[2]) == {601} and stage_dfs[
        2
    ].count() == len(stage_docs[2])
    assert (stage_docs[3][700]["text"], stage_docs[3][700]["n_chars"]) == (
        "lo password=[REDACTED] mi",
        25,
    )
    assert [
        stage_docs[3][400 + n]["text"] for n in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert (
        {doc_id for (doc_id,) in collect_sorted_tuples(packed_df, "doc_id")}
        == set(stage_docs[3])
        == set(stage_docs[2])
    )

"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = [
    "ba",
    "den",
    "fi",
    "gor",
    "hu",
    "kel",
    "lo",
    "mi",
    "nar",
    "pö",
    "ru",
    "sti",
    "té",
    "vo",
    "zan",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï 🙂\u00a0cödé\u2003日本語 \x00 end",
    "a\n\n\nb  c\r\n",
    "x" * 5_000,
]


def words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    return " ".join(words(chance, count))


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding)`` tuples."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names to ``df``, to test for column name collisions."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def compute_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}

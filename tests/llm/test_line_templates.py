"""Tests for line templates against hand-computed results and a pure-Python reference implementation."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import xxhash64

from rollwatch.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    recurring_templates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

NAMES = ["ann", "bob", "cy", "dee", "eve", "flo"]


def generate_site_pages() -> tuple[list[tuple], list[str]]:
    rng = random.Random(1)
    bodies = [
        f"{prose(rng, 20)}\n\n{n} {n + 1} {n + 2}\nonly {name}\nonly {name}"
        for n, name in enumerate(NAMES)
    ]
    pages = [
        f"{n}:00 Page {n} of 9\n{bodies[n]}\nPosted by {name} in the forum"
        for n, name in enumerate(NAMES)
    ]
    return list(enumerate(pages)), bodies


def test_variable_fields_become_wildcards(spark):
    templates = collect_sorted_tuples(
        recurring_templates(documents(spark, generate_site_pages()[0]))
    )
    assert templates == [
        ("<*> Page <*> of <*>", 6, 0),
        ("Posted by <*> in the forum", 6, 0),
    ]


def test_drops_all_template_lines_and_preserves_edge_case_rows(spark):
    pages, bodies = generate_site_pages()
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        *[(20, "the same row again")] * 6,
        (21, "ba\n" * 100_000),
    ]
    rows = [*pages, *edge_case_rows, (None, "Posted by nobody in the forum\nlo")]
    rows.append((22, "ru\nPosted  by me in the forum\r\n" * 20_000))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_dropped", "lines", "row", "document", "dropped"
    )
    cleaned_df = drop_recurring_lines(docs_df, keep_first=False)
    assert cleaned_df.columns == docs_df.columns
    expected = [(n, body, 2) for n, body in enumerate(bodies)] + [
        (*row, 0) for row in edge_case_rows
    ]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_dropped") == [
        *expected,
        (22, "ru\n" * 20_000, 20_000),
        (None, "lo", 1),
    ]


def test_finds_template_despite_more_frequent_partial_matches(spark):
    # The bylines are synthetic test data.
    lines = ["Posted by admin in our forum", "Posted by staff on the wiki"] * 2
    lines += [
        f"Posted by {''.join(name)} in the forum"
        for name in itertools.product("abcdefghij", repeat=3)
    ]
    templates_df = recurring_templates(documents(spark, enumerate(lines)))
    assert collect_sorted_tuples(templates_df) == [
        ("Posted by <*> in the forum", 1_000, 4)
    ]


def test_recurrence_threshold_is_two_documents_for_long_lines_and_five_for_short(spark):
    rng = random.Random(3)
    long_line, short_line, prefix, repeated_line = (
        prose(rng, size) for size in (51, 50, 50, 60)
    )
    unchanged_rows = [
        (1, f"ba\n{long_line}"),
        (2, f"{prefix} ann"),
        (3, f"{repeated_line}\n{repeated_line}"),
        *((n, short_line) for n in range(4, 8)),
    ]
    cleaned_df = drop_recurring_lines(
        documents(
            spark, [*unchanged_rows, (8, f"{long_line}\nlo"), (9, f"mi\n{prefix} bob")]
        )
    )
    assert collect_sorted_tuples(cleaned_df) == [
        *((*row, 0) for row in unchanged_rows),
        (8, "lo", 1),
        (9, "mi", 1),
    ]


def test_clustering_of_large_leaves_matches_reference(spark, any_size):
    rng = random.Random(2)
    rules = TemplateRules(min_documents=4, leading_tokens=1, similarity_percent=60)

    def generate_line() -> str:
        return " ".join(
            rng.choices(["a", "b", "c", "d", "e", "x1", "22"], k=rng.randint(1, 7))
        )

    doc_lines = [[generate_line() for _ in range(4)] for _ in range(150)]
    line_counts = Counter(line for lines in doc_lines for line in lines)
    hashes = dict(
        collect_sorted_tuples(
            documents(spark, enumerate(line_counts)).select("text", xxhash64("text"))
        )
    )

    leaves, leader_by_line = defaultdict(list), {}
    for variant in sorted(
        line_counts,
        key=lambda line: (-line_counts[line].bit_length(), hashes[line] % 2**64),
    ):
        tokens = re.sub(r"\S*\d\S*", "<*>", variant).split()
        tokens = variant.split() if set(tokens) == {"<*>"} else tokens
        leaf, min_matches = leaves[len(tokens), tokens[0]], math.ceil(
            len(tokens) * 60 / 100
        )
        matching_leaders = (
            leader
            for leader, leader_tokens in leaf
            if sum(a == b for a, b in zip(tokens, leader_tokens)) >= min_matches
        )
        leader_by_line[variant] = next(matching_leaders, variant)
        if leader_by_line[variant] == variant:
            leaf.append((variant, tokens))

    cluster_doc_ids = defaultdict(set)
    for doc_id, lines in enumerate(doc_lines):
        for variant in lines:
            cluster_doc_ids[leader_by_line[variant]].add(doc_id)
    expected = [
        (
            n,
            "\n".join(
                line
                for line in lines
                if len(cluster_doc_ids[leader_by_line[line]]) < 4
                or n == min(cluster_doc_ids[leader_by_line[line]])
            ),
        )
        for n, lines in enumerate(doc_lines)
    ]
    assert sum(variant != leader for variant, leader in leader_by_line.items()) > 50
    docs_df = documents(spark, enumerate(map("\n".join, doc_lines)))
    assert (
        collect_sorted_tuples(drop_recurring_lines(docs_df, rules), "doc_id", "text")
        == expected
    )

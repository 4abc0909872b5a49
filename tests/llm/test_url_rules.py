"""Tests for URL rule matching against a brute-force reference."""

import random
import re

from rollwatch.llm.prefix_join import prefix_join
from rollwatch.llm.url_rules import apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, overriding, collect_sorted_tuples

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}
RULE_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}


def expected_verdict_row(page_id: int, url: str, rules: list[tuple]) -> dict:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    valid_rules = [
        (h.lower(), p or "", verdict)
        for h, p, verdict in rules
        if h is not None and verdict
    ]
    host_rules = [rule for rule in valid_rules if f".{host}".endswith(f".{rule[0]}")]
    matching_rules = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in host_rules
        if path.startswith(p)
    ]
    *_, rule, verdict = max(matching_rules, default=(None, "block"))
    return dict(
        page_id=page_id,
        url=url,
        key="clash",
        host=host,
        path=path,
        rule=rule,
        verdict=verdict,
    )


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "a-b", "ab", "B"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "/" + "".join(
            rng.choices(["a", "/", "é", "!", "\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [("tie", "/", "allow"), ("tie", "/", "block"), ("bare", None, "allow")]
    rules += [(None, "/", "allow"), ("a", "/", None)]
    urls = [
        f"https://{random_host()}{random_path()}{rng.choice(['', '?q=/a', '#a'])}"
        for _ in range(900)
    ]
    urls += ["http://a.b/a"] * 450 + [
        None,
        "",
        "a.b/a",
        "://",
        "x://tie",
        "x://tie/",
        "x://bare?x",
    ]
    urls += ["x://É.a/", "x://u@a:80/", "x://a/r?u=y://b/", "x://a/\n"]
    pages = [(index % 1_000 or None, url) for index, url in enumerate(urls)]

    with overriding(spark, {"spark.sql.shuffle.partitions": 11}):
        pages_df = with_conflicting_columns(
            make_df(spark, PAGE_SCHEMA, pages), "host", "verdict", "key"
        )
        verdicts_df = apply_url_rules(
            pages_df, make_df(spark, RULE_SCHEMA, rules), default="block"
        )
        assert_same_rows(
            verdicts_df, [expected_verdict_row(*page, rules) for page in pages]
        )


def test_default_verdict_applies_without_rules(spark):
    verdicts_df = apply_url_rules(
        make_df(spark, PAGE_SCHEMA, [(1, "http://A.org/x")]),
        make_df(spark, RULE_SCHEMA, []),
    )
    assert collect_sorted_tuples(verdicts_df) == [
        (1, "http://A.org/x", "a.org", "/x", None, "allow")
    ]


def test_prefix_join_matches_deeply_nested_prefixes_without_udfs_or_join_operators(
    spark, capsys
):
    keys = ["a" * length for length in range(30)] + ["ab", "b"]
    points_df = make_df(spark, {"key": "string", "point": "string"}, zip(keys, keys))
    joined_df = prefix_join(points_df, points_df.withColumnRenamed("point", "prefix"))
    assert collect_sorted_tuples(joined_df) == sorted(
        (key, prefix) for key in keys for prefix in keys if key.startswith(prefix)
    )
    joined_df.explain()
    assert not re.search("Python|Arrow|Pandas|Join|Cartesian", capsys.readouterr().out)

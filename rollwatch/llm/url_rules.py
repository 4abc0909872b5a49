"""Allow or block URLs by host and path rules, using only built-in DataFrame functions.

With its labels reversed, a host is a prefix of all its subdomains: ``org.example.`` is a prefix of
``org.example.blog.``. One range join matches each host to the rule hosts that cover it, and a second
matches the rule paths under those hosts. Neither the pages nor the rules are assumed to be small.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
)

from rollwatch.llm.prefix_join import prefix_join
from rollwatch.staging import stage_as_table

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule (host plus path) takes precedence, then the
    longer host, then ``block`` over ``allow``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Rules with a null host or verdict are ignored, and a null path is treated as empty.

    The host is everything between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased. A null
    URL, or one without ``://``, has an empty host and path. All rows and columns are preserved, except
    that the four output columns replace existing columns of the same name.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": _lower_ascii(host), "path": path}
    )
    host_paths = stage_as_table(parsed.select("host", "path").distinct())
    matched_rules = stage_as_table(resolve_matching_rules(host_paths, rules))
    with_verdicts = parsed.join(matched_rules, ["host", "path"], "left").fillna(
        {"verdict": default}
    )
    return with_verdicts.select(parsed["*"], "rule", "verdict")


def resolve_matching_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``verdict`` for each distinct ``host`` and ``path`` with a match."""
    rules = rules.dropna(subset=["host", "verdict"]).select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule_name = concat("host", "path")
    can_match = ~col("host").contains("/") & ~rule_name.contains("#")
    rules = (
        rules.filter(can_match)
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )

    # In both joins, a point's key suffix only acts as a salt, spreading a skewed host or path across the ranges.
    host_join_key = concat_ws("/", _host_key(), "path").alias("key")
    host_matches = prefix_join(
        host_paths.select(host_join_key, struct("host", "path").alias("point")),
        rules.select(_host_key().alias("key"), col("host").alias("prefix")).distinct(),
    )
    path_join_key = concat_ws("#", "prefix", "point.path", "point.host").alias("key")
    precedence = struct(
        length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
    )
    path_matches = prefix_join(
        stage_as_table(host_matches.select(path_join_key, "point")),
        rules.select(
            concat_ws("#", "host", "path").alias("key"), precedence.alias("prefix")
        ),
    )
    best_matches = path_matches.groupBy("point.host", "point.path").agg(
        F.max("prefix").alias("winner")
    )
    return best_matches.select("host", "path", "winner.rule", "winner.verdict")


def _host_key() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Template-based removal of boilerplate lines, using only built-in DataFrame functions.

Lines are parsed as in the Drain log parser (He, Zhu, Zheng and Lyu, "Drain", ICWS 2017). Tokens containing
a digit become wildcards, and a fixed-depth tree routes each line to a leaf by its token count and leading
tokens. Within a leaf, a line is clustered with an earlier one if they match in enough positions, and the
positions where a cluster's lines differ also become wildcards.

The distinct lines of a leaf are grouped by leader clustering, most frequent first: each is assigned to the
earliest similar leader, or else becomes a leader. A leaf may hold a large part of the corpus, so it is never
scanned by a single task. Instead, leaders are selected from growing batches of its earliest lines, and all
other lines are matched against them in parallel. A large group of similar lines is therefore assigned to its
leader without pairwise comparison, and the clusters are the same as those of the sequential algorithm.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from rollwatch.staging import broadcast_if_within_limit, stage_as_table

WILDCARD = "<*>"

# Approximate lines per leaf in the first batch, and the growth per iteration. Both affect performance only.
_INITIAL_BATCH_SIZE = 8
_BATCH_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class TemplateRules:
    """Line clustering settings, and the minimum document frequency at which a template is boilerplate.

    Lines with more than ``long_tokens`` tokens do not repeat by chance, so their threshold is two documents.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity_percent: int = 70
    long_tokens: int = 50

    def __post_init__(self):
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or not 0 < self.similarity_percent <= 100
        ):
            raise ValueError(
                "A template needs two documents or more, and a similarity from 1 to 100 percent."
            )


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), keep_first: bool = True
) -> DataFrame:
    """Remove lines that match recurring templates from each ``text``, and count them in ``n_dropped``.

    With ``keep_first``, the document with the smallest ``doc_id`` keeps a template's lines, so that a heavily
    duplicated text is not removed from the corpus entirely. Lines are split on ``\\n``. Blank lines and lines
    that repeat only within one document are always kept. A null text stays null. Rows with the same
    ``doc_id`` (including null) and ``text`` count as one document and are cleaned identically. All rows and
    columns are preserved, except that an existing ``n_dropped`` column is overwritten.
    """
    occurrences, _ = _cluster_lines(docs, rules)
    recurring = stage_as_table(_find_recurring_clusters(occurrences, rules))
    lines_to_drop = occurrences.join(
        broadcast_if_within_limit(recurring, recurring.count()), "cluster"
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            ~col("doc_id").eqNullSafe(col("first_doc_id"))
        )
    lines_to_drop = stage_as_table(lines_to_drop.select("document", "line_no"))
    edits = lines_to_drop.groupBy("document").agg(
        collect_set("line_no").alias("dropped")
    )

    rows = docs.select(struct("*").alias("row"), _document_key().alias("document"))
    rows = rows.join(
        broadcast_if_within_limit(edits, lines_to_drop.count()), "document", "left"
    )
    lines = col("lines")
    retained = transform(
        array_except(sequence(lit(0), size(lines) - 1), "dropped"), lambda i: lines[i]
    )
    is_edited = isnotnull("dropped")
    cleaned = col("row").withField(
        "text", when(is_edited, array_join(retained, "\n")).otherwise(col("row.text"))
    )
    cleaned = cleaned.withField(
        "n_dropped", when(is_edited, size("dropped")).otherwise(0).cast("long")
    )
    return (
        rows.withColumn("lines", split("row.text", "\n"))
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each recurring ``template`` with its document count (``n_documents``) and ``first_doc_id``."""
    occurrences, assignments = _cluster_lines(docs, rules)
    recurring = stage_as_table(_find_recurring_clusters(occurrences, rules))
    leaders = _load_variant_tokens(
        docs, recurring.selectExpr("cluster", "cluster AS variant")
    )
    differences = assignments.select("cluster", explode("differing").alias("position"))
    wildcard_positions = differences.groupBy("cluster").agg(
        collect_set("position").alias("fields")
    )
    tokens = transform(
        "tokens",
        lambda token, i: when(array_contains("fields", i), WILDCARD).otherwise(token),
    )
    templates = recurring.join(leaders, "cluster").join(
        wildcard_positions, "cluster", "left"
    )
    return templates.select(
        array_join(tokens, " ").alias("template"), "n_documents", "first_doc_id"
    )


def _cluster_lines(
    docs: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return every non-blank line with its ``cluster``, and the cluster assignments of non-leader variants.

    A variant is a distinct line, identified by its 64-bit hash. A cluster's id is that of its leader variant.
    """
    lines = _explode_lines(docs).filter(col("line").rlike(r"\S"))
    occurrences = stage_as_table(_with_leaf(lines, rules).drop("line"))

    # Only leaves with multiple variants and enough occurrences to reach the threshold need clustering.
    variants = stage_as_table(
        occurrences.groupBy("leaf", "is_long", "variant").agg(count("*").alias("uses"))
    )
    leaves = variants.groupBy("leaf", "is_long").agg(
        count("*").alias("variants"), F.sum("uses").alias("uses")
    )
    eligible = stage_as_table(
        leaves.filter((col("variants") > 1) & (col("uses") >= _min_documents(rules)))
    )
    candidates = variants.join(
        broadcast_if_within_limit(eligible.select("leaf"), eligible.count()),
        "leaf",
        "left_semi",
    )

    assignments = _assign_to_leaders(
        stage_as_table(_load_variant_tokens(docs, stage_as_table(candidates))), rules
    )
    clusters = broadcast_if_within_limit(
        assignments.select("variant", "cluster"), assignments.count()
    )
    clustered = occurrences.join(clusters, "variant", "left").withColumn(
        "cluster", coalesce("cluster", "variant")
    )
    return clustered.drop("leaf", "variant"), assignments


def _assign_to_leaders(variants: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each non-leader variant with its earliest similar leader (``cluster``) and the ``differing`` positions."""
    # Rank variants by the order of magnitude of their frequency, highest first, and then by hash.
    tier = 63 - floor(log2("uses"))
    rank = shiftleft(tier, 57) + shiftrightunsigned("variant", 7)
    min_matches = ceil(
        size("tokens").cast("long") * rules.similarity_percent / 100
    ).cast("int")
    pending = stage_as_table(
        _with_rarest_fields(
            variants.withColumns({"tier": tier, "turn": rank, "needed": min_matches})
        )
    )

    assignments, batch_size = [], _INITIAL_BATCH_SIZE
    while True:
        leaders = _select_leaders(_earliest_variants(pending, batch_size))
        others = pending.join(leaders, "variant", "left_anti")
        pairs = _similar_pairs(pending.join(leaders, "variant", "left_semi"), others)
        first_match = min_by(struct("cluster", "differing"), "model_turn").alias(
            "first"
        )
        matched = stage_as_table(
            pairs.groupBy("variant").agg(first_match).select("variant", "first.*")
        )
        assignments.append(matched)
        matched_ids = broadcast_if_within_limit(
            matched.select("variant"), matched.count()
        )
        pending = stage_as_table(others.join(matched_ids, "variant", "left_anti"))
        batch_size = batch_size * _BATCH_GROWTH_FACTOR
        if not pending.count():
            return reduce(DataFrame.union, assignments)


def _with_rarest_fields(variants: DataFrame) -> DataFrame:
    """Keep the variants that could match another, and add the positions of their ``rarest`` fields.

    This is prefix filtering, where a field is a (leaf, position, token) triple. Two variants that match in
    ``needed`` fields must share one of the ``size - needed + 1`` rarest fields of each. Fields that occur in
    only one variant are omitted from that prefix.
    """
    fields = variants.select("leaf", "variant", posexplode("tokens"))
    fields = fields.select(
        "variant", "pos", xxhash64("leaf", "pos", "col").alias("field")
    )
    shared = stage_as_table(
        fields.groupBy("field")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    by_rarity = sort_array(collect_list(struct("holders", "pos")))["pos"]
    positions = (
        fields.join(shared, "field").groupBy("variant").agg(by_rarity.alias("rarest"))
    )
    slack = size("rarest") - col("needed")
    return (
        variants.join(positions, "variant")
        .filter(slack >= 0)
        .withColumn("rarest", F.slice("rarest", 1, slack + 1))
    )


def _earliest_variants(variants: DataFrame, limit: int) -> DataFrame:
    """Return roughly the first ``limit`` variants of each leaf by rank. Relies on uniform hashes within a tier."""
    n_before = F.sum("count").over(Window.partitionBy("leaf").orderBy("tier")) - col(
        "count"
    )
    tiers = variants.groupBy("leaf", "tier").count()
    cutoffs = stage_as_table(
        tiers.withColumn("share", (limit - n_before) / col("count")).filter(
            col("share") < 1
        )
    )
    with_cutoffs = variants.join(
        broadcast_if_within_limit(cutoffs, cutoffs.count()), ["leaf", "tier"], "left"
    )
    is_selected = isnull("share") | (
        shiftrightunsigned("variant", 11) / 2**53 < col("share")
    )
    return with_cutoffs.filter(is_selected).select(variants.columns)


def _select_leaders(batch: DataFrame) -> DataFrame:
    """Return each ``variant`` that is not similar to any earlier leader in the batch."""
    leaders = batch.select("variant")
    edges = stage_as_table(_similar_pairs(batch, batch).select("cluster", "variant"))
    while n_edges := edges.count():
        # A variant with no edge to an earlier one is a leader, so its neighbours cannot be leaders.
        unresolved = broadcast_if_within_limit(
            edges.selectExpr("variant AS cluster"), n_edges
        )
        matched = broadcast_if_within_limit(
            stage_as_table(
                edges.join(unresolved, "cluster", "left_anti").select("variant")
            ),
            n_edges,
        )
        leaders = leaders.join(matched, "variant", "left_anti")
        edges = edges.join(matched, "variant", "left_anti").join(
            matched.toDF("cluster"), "cluster", "left_anti"
        )
        edges = stage_as_table(edges)
    leaders = stage_as_table(leaders)
    return broadcast_if_within_limit(leaders, leaders.count())


def _similar_pairs(references: DataFrame, variants: DataFrame) -> DataFrame:
    """Pair each ``variant`` with every earlier, similar reference (``cluster``) and their ``differing`` positions."""

    def explode_fields(df: DataFrame) -> DataFrame:
        field = xxhash64("leaf", "pos", col("tokens")[col("pos")])
        return df.withColumn("pos", explode("rarest")).select(
            field.alias("field"), "variant", "turn"
        )

    candidates = (
        explode_fields(references)
        .toDF("field", "cluster", "model_turn")
        .join(explode_fields(variants), "field")
    )
    pairs = (
        candidates.filter(col("model_turn") < col("turn"))
        .select("cluster", "variant")
        .distinct()
    )
    pairs = pairs.join(
        references.selectExpr(
            "variant AS cluster", "turn AS model_turn", "tokens AS model"
        ),
        "cluster",
    )
    pairs = pairs.join(variants.select("variant", "tokens", "needed"), "variant")
    positions = sequence(lit(0), size("tokens") - 1)
    pairs = pairs.withColumn(
        "differing", F.filter(positions, lambda i: col("tokens")[i] != col("model")[i])
    )
    is_similar = size("tokens") - size("differing") >= col("needed")
    return pairs.filter(is_similar).select(
        "variant", "cluster", "model_turn", "differing"
    )


def _find_recurring_clusters(occurrences: DataFrame, rules: TemplateRules) -> DataFrame:
    doc_counts = occurrences.groupBy("cluster", "is_long").agg(
        count_distinct("document").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return doc_counts.filter(col("n_documents") >= _min_documents(rules)).drop(
        "is_long"
    )


def _min_documents(rules: TemplateRules) -> Column:
    return when(col("is_long"), 2).otherwise(rules.min_documents)


def _load_variant_tokens(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Add ``tokens`` to the given staged variants by rereading their lines from the documents."""
    lines = (
        _explode_lines(docs)
        .select("variant", "line")
        .join(broadcast_if_within_limit(variants, variants.count()), "variant")
    )
    return _with_tokens(lines.distinct()).drop("line")


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", _document_key().alias("document"), "text")
    lines = keyed.select(
        "doc_id", "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("variant", xxhash64("line"))


def _with_leaf(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Add the ``leaf`` and ``is_long`` columns, avoiding the cost of tokenising each line."""
    line = col("line")
    normalised = col("spaced")
    head = col("head")
    needs_cleanup = reduce(lambda a, b: a | b, map(line.contains, ["  ", *"\t\v\f\r"]))
    lines = lines.withColumn(
        "spaced",
        trim(when(needs_cleanup, regexp_replace(line, r"\s+", " ")).otherwise(line)),
    )
    n_tokens = (
        octet_length(normalised) - octet_length(replace(normalised, lit(" "))) + 1
    )
    lines = lines.withColumns(
        {
            "size": n_tokens,
            "head": substring_index(normalised, " ", rules.leading_tokens),
        }
    )
    should_mask = head.rlike("[0-9]") & normalised.rlike(r"(?<!\S)[^\s0-9]++(?!\S)")
    masked = when(
        should_mask, regexp_replace(head, r"(?<!\S)[^\s0-9]*+[0-9]\S*", WILDCARD)
    ).otherwise(head)
    lines = lines.withColumns(
        {"leaf": xxhash64("size", masked), "is_long": col("size") > rules.long_tokens}
    )
    return lines.drop("spaced", "size", "head")


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Add each line's ``tokens``, masking those that contain a digit.

    A line in which every token contains a digit is treated as data and left unmasked.
    """
    words = col("tokens")
    masked = transform(
        words, lambda word: when(word.rlike("[0-9]"), WILDCARD).otherwise(word)
    )
    should_mask = col("line").rlike("[0-9]") & exists(
        words, lambda word: ~word.rlike("[0-9]")
    )
    tokenised = lines.withColumn("tokens", array_remove(split("line", r"\s"), ""))
    return tokenised.withColumn("tokens", when(should_mask, masked).otherwise(words))


def _document_key() -> Column:
    return xxhash64("doc_id", "text")

"""Mix sources to target weights by pivotal sampling, using only Spark built-in functions.

If a source's target is 1.3 times its size, each document gets one copy and a 30% chance of another.
Independent Bernoulli draws would miss the target through sampling variance. Instead, documents are
paired, and a random draw reallocates their expected word counts until one of the two has a whole
extra copy or none. This preserves both the inclusion probabilities and the pair's total. Undecided
entries move up a reduction tree, so a source of any size is processed in small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rollscore.llm.corpus import DOC_KEY_COLUMNS, with_document_key, ranked
from rollscore.operators.relational import (
    join_lookup,
    broadcast_or_salted_join,
    union_all,
)
from rollscore.sources.folders import materialize

# The mix targets SCALE times the corpus word count, with at most MAX_COPIES of any document.
SCALE = 1.5
MAX_COPIES = 2
# Average number of entries per node of the reduction tree.
FAN_IN = 64

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the ``cycle`` weights to sources round-robin, in code point order with nulls last."""
    sources = ranked(docs.select("source").distinct(), asc_nulls_last("source"))
    weights = array(*(lit(float(weight)) for weight in cycle))
    weight_idx = (col("rank") % len(cycle)).cast("int")
    return sources.select("source", weights[weight_idx].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = SCALE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute each row's copy count in the mix, given a table of ``source`` and ``weight``.

    A budget of ``scale`` times the total word count is allocated to sources by weight. Targets are
    capped at ``max_copies`` times the source size, and the excess is redistributed to the other
    sources. Each source ends within half a document of its target. Returns ``doc_id``, ``source``,
    ``size`` in words, ``source_size``, ``target``, ``copies`` and the sampled word count ``taken``.
    The result depends on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight are excluded, and
    multiple weights for one source are summed. Rows without words are never sampled. Rows with the
    same id, text and source are sampled together, as one document of their combined size.
    """
    copy_counts = _compute_copy_counts(docs, weights, scale, max_copies, seed, fan_in)
    exploded = copy_counts.withColumn("row", explode(sequence(lit(1), "rows")))
    columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
    return exploded.selectExpr(*columns, "copies * size AS taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = SCALE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the mixed corpus, repeating each row according to its ``plan_mix`` copy count."""
    copy_counts = _compute_copy_counts(docs, weights, scale, max_copies, seed, fan_in)
    sampled_keys = copy_counts.where("copies > 0").select(
        *DOC_KEY_COLUMNS, "source", "copies"
    )
    rows = with_document_key(docs).withColumn("source", col("row.source"))
    sampled_rows = join_lookup(
        rows, sampled_keys, [*DOC_KEY_COLUMNS, "source"], "inner"
    )
    return sampled_rows.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _compute_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    scale: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return each distinct document with its input row count (``rows``) and ``copies`` per row."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = coalesce(regexp_count("row.text", lit(_WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    doc_sizes = with_document_key(docs).select(
        *DOC_KEY_COLUMNS, "row.doc_id", "row.source", word_count.alias("size")
    )
    documents = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    )
    sources = _compute_source_targets(documents, weights, scale, max_copies)
    (max_source_docs,) = sources.selectExpr("nvl(max(documents), 0)").first()

    rate = expr("nvl(try_divide(target, source_size), 0)")
    total_words = col("size") * col("rows")
    undecided = broadcast_or_salted_join(
        documents, sources, ["source"], DOC_KEY_COLUMNS
    ).select(
        "source",
        "documents",
        struct(
            total_words.alias("words"),
            xxhash64(*DOC_KEY_COLUMNS, lit(seed)).alias("lot"),
            struct(*documents.columns, "source_size", "target").alias("document"),
            ((rate - floor(rate)) * total_words).alias("expected"),
        ).alias("entry"),
    )
    decided, docs_per_node = [], 1
    while docs_per_node < max_source_docs:
        docs_per_node *= fan_in
        level = materialize(_reduce_tree_level(undecided, docs_per_node))
        decided.append(level.where("NOT undecided").select("entry"))
        undecided = level.where("undecided")
    # The last entry of each source cannot be paired, so round it to the nearest whole copy.
    extra_copy = expr("CAST(2 * expected > words AS INT)")
    entries = union_all([*decided, undecided.select("entry")])
    return entries.select(
        "entry.document.*", "entry.words", "entry.expected"
    ).withColumn("copies", when(col("size") > 0, floor(rate) + extra_copy).otherwise(0))


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Return each ``source`` with its ``documents``, ``source_size`` and ``target``."""
    sizes = documents.groupBy("source").agg(
        count("*").alias("documents"), expr("sum(size * rows) AS source_size")
    )
    positive_weights = weights.where("weight > 0")
    source_weights = positive_weights.groupBy("source").agg(
        expr("sum(double(weight)) AS weight")
    )
    sources = materialize(
        join_lookup(sizes, source_weights, ["source"]).fillna(0.0, ["weight"])
    )
    cap = col("source_size").cast("double") * max_copies

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining_budget = scale * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_level,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", least(col("weight") * level, cap)).drop(
        "weight"
    )


def _reduce_tree_level(entries: DataFrame, docs_per_node: int) -> DataFrame:
    """Sample within nodes covering ``docs_per_node`` documents, leaving one ``undecided`` each.

    Entries are paired longest first so that the leftover, which causes the rounding error, is short.
    """
    random_key = xxhash64("entry.lot", lit(docs_per_node))
    nodes = (
        entries.withColumn("entry", col("entry").withField("lot", random_key))
        .groupBy(
            "source",
            "documents",
            pmod("entry.lot", ceil(col("documents") / docs_per_node)),
        )
        .agg(sort_array(collect_list("entry"), asc=False).alias("entries"))
    )
    tail = F.slice("entries", 2, size("entries"))
    reduced = aggregate(tail, F.slice("entries", 1, 1), _pivotal_sampling_step)
    exploded = nodes.select(
        "source", "documents", posexplode(reduced).alias("place", "entry")
    )
    return exploded.selectExpr("source", "documents", "entry", "place = 0 AS undecided")


def _pivotal_sampling_step(entries: Column, newcomer: Column) -> Column:
    """Decide either ``entries[0]`` or ``newcomer``, keeping the undecided one at index 0."""
    pivot = entries[0]
    total = pivot["expected"] + newcomer["expected"]
    upper = least(total, pivot["words"])
    lower = greatest(total - newcomer["words"], lit(0.0))
    uniform_draw = shiftrightunsigned(xxhash64(newcomer["lot"]), 11) / float(1 << 53)

    def reallocate(winner: Column, loser: Column) -> Column:
        winner_included = array(
            loser.withField("expected", total - winner["words"]),
            winner.withField("expected", winner["words"].cast("double")),
        )
        loser_excluded = array(
            winner.withField("expected", total), loser.withField("expected", lit(0.0))
        )
        return when(total >= winner["words"], winner_included).otherwise(loser_excluded)

    pivot_wins = uniform_draw * (upper - lower) < pivot["expected"] - lower
    pair = when(pivot_wins, reallocate(pivot, newcomer)).otherwise(
        reallocate(newcomer, pivot)
    )
    return concat(pair, F.slice(entries, 2, size(entries)))

"""Mix sources to target weights with Pareto order sampling (Rosen, 1997), using only DataFrame operations.

A source whose target is 2.4 times its size always contributes two full copies of every document. The
remaining 0.4 is a fixed-size sample with unequal probabilities: documents are ranked by their
random odds divided by their inclusion odds, and the lowest ranks are selected.

A fixed document count does not give a fixed word count, so each source is stratified by document size,
with quotas chosen to meet the word target. This also preserves the source's length distribution.
Each stratum is ranked in slices, without the text column, to find its cutoff: the last document in its
sample. Every document is then compared with that cutoff within its own partition. Only the targets are
computed in a single task, from one row per source.
"""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.planning import once
from stockroom.llm.batches import text_or_empty
from stockroom.operators.joins import lookup_join
from stockroom.operators.ordering import Ordering, RowNumber, RunningSum
from stockroom.session import configure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Document sizes within a stratum differ by at most 19%.
STRATA_PER_DOUBLING = 4

_STRATUM_KEYS = ["source", "stratum"]
_ADDED_COLUMNS = ("size", "source_size", "target", "copies")

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: float = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with ``size``, ``source_size`` and ``target``.

    Sizes are word counts. The total budget, ``share`` times the corpus size, is split across sources by
    ``weights``: either a mapping, where a missing source has weight 0, or a sequence assigned round-robin to
    the sources in code point order, nulls last. Each target is capped at ``max_copies`` times the source size,
    and the excess is redistributed by weight. Within a stratum, the probability of an extra copy depends on
    the document's ``preference``, which defaults to its size; null and negative values count as 0.

    A null source is treated like any other. Null or blank texts have size 0 and get only the full copies.
    Random draws are hashes of the seed, id and text, so results are deterministic regardless of partitioning.
    Duplicate rows count as separate documents. Documents are never split, so a source with a few very long
    documents may miss its target by half a document, or contribute nothing. Other columns pass through unless
    their name collides with an added column. Empty input returns an empty result.
    """
    mixed_df = _compute_mix(docs, weights, share, max_copies, preference, seed)
    passthrough_cols = [
        F.col(alias).alias(name)
        for alias, name in zip(mixed_df.columns, docs.columns)
        if name.lower() not in _ADDED_COLUMNS
    ]
    return mixed_df.select(*passthrough_cols, *_ADDED_COLUMNS)


def resample_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: float = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated by the number of copies that ``mix_sources`` assigns to it."""
    mixed_df = _compute_mix(docs, weights, share, max_copies, preference, seed)
    exploded_df = mixed_df.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return exploded_df.drop(*_ADDED_COLUMNS).toDF(*docs.columns)


def _compute_mix(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_copies: float,
    preference: Column | None,
    seed: int,
) -> DataFrame:
    """Return the input columns, aliased to avoid collisions, plus the added columns. Spark prunes unused ones."""
    configure(docs.sparkSession)
    input_aliases = [f"own_{i}" for i in range(len(docs.columns))]
    sized_df = docs.select(
        "*",
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col("source").alias("name")).alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        (F.lit(None) if preference is None else F.greatest(preference, F.lit(0)))
        .cast("double")
        .alias("preference"),
        once(F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")).alias(
            "size"
        ),
    )
    sized_df = sized_df.toDF(
        *input_aliases, *sized_df.columns[len(input_aliases) :]
    ).withColumns(
        {
            "stratum": F.coalesce(
                F.floor(F.log2("size") * STRATA_PER_DOUBLING), F.lit(-1)
            ),
            "preference": F.coalesce("preference", "size"),
        }
    )
    draws_df = storage.materialize(sized_df.drop(*input_aliases), "draws")
    strata_df = draws_df.groupBy(*_STRATUM_KEYS).agg(
        F.count("*").alias("docs"),
        F.sum("size").alias("words"),
        F.sum("preference").alias("all_preference"),
    )
    quotas_df = _compute_stratum_quotas(
        _compute_source_targets(strata_df, weights, share, max_copies)
    )
    quotas_df = storage.materialize(
        quotas_df.withColumn("stratum_id", F.monotonically_increasing_id()), "quotas"
    )
    cutoffs_df = _compute_cutoffs(
        lookup_join(draws_df, quotas_df.filter("quota > 0"), _STRATUM_KEYS)
    )
    cutoffs_df = storage.materialize(
        quotas_df.join(cutoffs_df, "stratum_id", "left"), "cut-offs"
    )

    def with_copies(df: DataFrame, is_sampled: Column) -> DataFrame:
        copies = F.col("whole_copies") + F.when(is_sampled, 1).otherwise(0)
        return df.withColumn("copies", copies.cast("int")).select(
            *input_aliases, *_ADDED_COLUMNS
        )

    joined_df = lookup_join(sized_df, cutoffs_df, _STRATUM_KEYS)
    sort_key = F.struct(_pareto_rank(), "draw")
    if cutoffs_df.filter("cuts_repeats").isEmpty():
        return with_copies(joined_df, sort_key <= F.col("last"))
    # Duplicate rows have the same rank. When a cutoff falls among them, break the tie by row number.
    is_tied = F.coalesce(
        F.col("cuts_repeats") & (sort_key == F.col("last")), F.lit(False)
    )
    tied_df = storage.materialize(
        joined_df.filter(is_tied).withColumn("row", F.monotonically_increasing_id()),
        "tied",
    )
    tied_df = Ordering.sample(tied_df, "stratum_id", ["row"]).with_columns(
        tied_df, repeat=RowNumber()
    )
    untied_df = with_copies(joined_df.filter(~is_tied), sort_key <= F.col("last"))
    return untied_df.union(with_copies(tied_df, F.col("repeat") <= F.col("last_picks")))


def _pareto_rank() -> Column:
    """Return a document's random odds divided by its inclusion odds. Zero-probability documents rank last."""
    preference_share = F.coalesce(
        F.try_divide("preference", "all_preference"), F.lit(0)
    )
    inclusion_prob = F.least(F.col("quota") * preference_share, F.lit(1))
    uniform = _to_uniform(F.col("draw"))
    rank = F.try_divide(uniform / (1 - uniform) * (1 - inclusion_prob), inclusion_prob)
    return F.least(rank, F.lit(sys.float_info.max)).alias("rank")


def _compute_cutoffs(draws_df: DataFrame) -> DataFrame:
    """Return the rank and draw of each stratum's ``last`` sampled document, and how many of its duplicates to take."""
    ranked_df = draws_df.select("stratum_id", "quota", _pareto_rank(), "draw")
    distinct_df = ranked_df.groupBy(*ranked_df.columns).count()
    duplicate_count = F.col("count")
    cumulative_df = Ordering.sample(
        ranked_df, "stratum_id", ["rank", "draw"]
    ).with_columns(distinct_df, upto=RunningSum(duplicate_count))
    remaining_quota = F.col("quota") - F.col("upto") + duplicate_count
    return cumulative_df.filter(remaining_quota.between(1, duplicate_count)).select(
        "stratum_id",
        F.struct("rank", "draw").alias("last"),
        remaining_quota.alias("last_picks"),
        (remaining_quota < duplicate_count).alias("cuts_repeats"),
    )


def _compute_source_targets(
    strata_df: DataFrame, weights: Weights, share: float, max_copies: float
) -> DataFrame:
    """Return one row per source, with its ``target`` and an array of at most 126 ``strata``."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_copies <= 0:
        raise ValueError(
            "There must be weights; they and the share can't be negative, and max_copies is positive"
        )
    sources_df = strata_df.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(
            F.collect_list(F.struct("stratum", "docs", "words", "all_preference")),
            False,
        ).alias("strata"),
    )
    source_name = F.col("source.name")
    if isinstance(weights, Mapping):
        weight = F.coalesce(
            *(
                F.when(source_name.eqNullSafe(key), value)
                for key, value in weights.items()
            ),
            F.lit(0),
        )
    else:
        weight_index = (
            F.row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1
        ) % len(weight_values)
        weight = F.lit([float(value) for value in weight_values])[weight_index]
    sources_df = sources_df.withColumns(
        {
            "weight": weight.cast("double"),
            "most": F.col("source_size") * float(max_copies),
        }
    )

    # Water-filling: sources reach their caps in this order. Each row's level is the words per unit of
    # weight left if all preceding sources are capped; the actual level is the maximum of these.
    cap_order_window = Window.orderBy(
        F.try_divide("most", "weight").asc_nulls_last(), "source"
    )
    full_window = cap_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = cap_order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = F.sum("source_size").over(full_window) * share - (
        F.sum("most").over(running_window) - F.col("most")
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    levels_df = sources_df.withColumn(
        "level",
        F.when(F.col("weight") > 0, remaining_words / remaining_weight).otherwise(0),
    )
    return levels_df.withColumn(
        "target",
        F.least(F.col("most"), F.max("level").over(full_window) * F.col("weight")),
    )


def _compute_stratum_quotas(sources_df: DataFrame) -> DataFrame:
    """Compute how many documents to sample from each stratum in addition to the full copies.

    Strata are processed from the longest documents to the shortest. Each is sampled at the rate needed to
    meet the remaining word target, so later strata compensate for the rounding error of earlier ones.
    """

    def allocate_quota(acc: Column, stratum: Column) -> Column:
        rate = F.greatest(
            F.least(F.try_divide(acc["missing"], acc["left"]), F.lit(1)), F.lit(0)
        )
        quota = (
            F.when(stratum["words"] > 0, F.round(stratum["docs"] * rate))
            .otherwise(0)
            .cast("bigint")
        )
        return F.struct(
            (acc["missing"] - quota / stratum["docs"] * stratum["words"]).alias(
                "missing"
            ),
            (acc["left"] - stratum["words"]).alias("left"),
            F.array_append(acc["quotas"], quota).alias("quotas"),
        )

    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    initial_state = F.struct(
        (F.col("target") - whole_copies * F.col("source_size")).alias("missing"),
        F.col("source_size").alias("left"),
        F.array().cast("array<bigint>").alias("quotas"),
    )
    quotas = F.aggregate("strata", initial_state, allocate_quota)["quotas"]
    allocated_df = sources_df.withColumns(
        {"quota": quotas, "whole_copies": whole_copies}
    )
    source_cols = ["source", "source_size", "target", "whole_copies"]
    return allocated_df.select(
        *source_cols, F.inline(F.arrays_zip("strata", "quota"))
    ).select(*source_cols, "strata.stratum", "strata.all_preference", "quota")


def _to_uniform(draw: Column) -> Column:
    """Map a document's draw deterministically to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(draw), 12) + 0.5) / 2**52

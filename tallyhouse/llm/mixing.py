"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are summed per cell, a combination of one level of each dimension. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), then finds one factor per level such that the product
of a cell's factors, capped at 1, is a sampling probability that meets all the marginal targets.

Cells are kept in a Spark table, so a dimension may have any number of levels, each with its own
target. Strongly correlated dimensions would take hundreds of sweeps over that table to converge.
Each sweep is therefore followed by raking a fixed-size summary, which fits the largest levels in
one step.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    counts_to_parent_indices,
    build_struct_array,
    make_text_udf,
    with_struct_fields,
)
from tallyhouse.llm.sampling import uniform
from tallyhouse.llm.words import split_words
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.scratch import Workspace, materialise

DIMENSIONS = ("source", "lang", "topic")
SUMMARY_CELLS = 125_000
TOLERANCE = 1e-6
N_TOPICS = 8
_KEYWORD_BYTES = 6
# Cap weights, which would otherwise diverge under conflicting targets.
_MAX_WEIGHT = 1e100
# Stop when a sweep leaves this fraction of the error: the fit is as close as the targets allow.
_STALL_RATIO = 0.95

Shares = Mapping[str | None, float]


def _compute_word_profile(n_topics: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    is_keyword = (pc.binary_length(words.vocabulary).to_numpy() >= _KEYWORD_BYTES)[
        words.ids
    ]
    text_word_keys = (counts_to_parent_indices(words.counts) << 32) + words.ids
    text_word_keys, counts = np.unique(text_word_keys[is_keyword], return_counts=True)
    text_indices, keyword_ids = np.divmod(text_word_keys, 1 << 32)
    hashes = (words.vocabulary_hashes() >> 32).astype(np.int64)
    top_keywords = np.zeros(len(texts), np.int64)
    np.maximum.at(top_keywords, text_indices, (counts << 32) + hashes[keyword_ids])
    return build_struct_array(
        n_tokens=words.counts, topic=top_keywords % (1 << 32) % n_topics
    )


def with_word_profile(docs: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """Derive ``n_tokens`` and ``topic`` from the text, overwriting those columns if they exist.

    Tokens are whitespace-separated words. The topic is the text's most frequent long word, hashed
    into one of ``n_topics`` buckets; texts with no long word go to the first bucket.
    """
    profile_udf = make_text_udf(
        lambda texts: _compute_word_profile(n_topics, texts),
        "n_tokens long, topic long",
    )
    return with_struct_fields(docs, profile_udf("text")).withColumn(
        "topic", concat(lit("topic"), "topic")
    )


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    initial_weights: np.ndarray | float = 1.0,
    tolerance: float = 1e-9,
    max_sweeps: int = 2000,
) -> tuple[np.ndarray, float]:
    """Return fitted cell weights and the largest marginal error as a fraction of all tokens.

    ``levels`` gives each cell's level in each dimension, and ``targets`` the target token count per
    level. A cell with a weight above 1 is sampled in full.
    """
    weights = initial_weights * np.ones(len(tokens))
    error = 0.0
    for _ in range(max_sweeps):
        error = 0.0
        for level, target in zip(levels, targets):
            expected = np.bincount(level, tokens * np.minimum(weights, 1), len(target))
            error = max(error, np.abs(expected - target).max() / max(tokens.sum(), 1))
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            weights = np.minimum(weights * factors[level], _MAX_WEIGHT)
        if error <= tolerance:
            break
    return weights, float(error)


def _cell_key(docs: DataFrame, dimensions: Sequence[str]) -> Column:
    return array(*(docs[name].cast("string") for name in dimensions))


def _value_index(value: Column, values: Sequence[str | None]) -> Column:
    """Return the index of ``value`` in ``values``, or ``len(values)`` if it is not found."""
    position = array_position(lit(list(values)).cast("array<string>"), value).cast(
        "int"
    )
    null_index = values.index(None) if None in values else len(values)
    return (
        when(value.isNull(), null_index)
        .when(position > 0, position - 1)
        .otherwise(len(values))
    )


def _lookup_share(value: Column, shares: Shares) -> Column:
    return lit([*map(float, shares.values()), 0.0])[_value_index(value, list(shares))]


def _aggregate_by_level(cells: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate cells by level, keyed by ``axis, value``, where ``axis`` is the dimension index."""
    exploded = cells.select("*", posexplode("cell").alias("axis", "value"))
    return exploded.groupBy("axis", "value").agg(*agg_exprs)


def _expected_sampled_tokens() -> Column:
    return F.sum(col("tokens") * least("weight", lit(1.0)))


def _allocate_token_budget(levels: DataFrame, n_axes: int, budget: float) -> DataFrame:
    """Allocate the budget by ``share`` into ``wanted``, redistributing any level's shortfall."""
    rates, n_saturated = [0.0] * n_axes, None
    while True:
        allocation = col("share") * lit(rates)[col("axis")]
        is_saturated = allocation >= col("tokens")
        remaining_budget = budget - F.sum(
            when(is_saturated, col("tokens")).otherwise(0)
        )
        rate = zeroifnull(
            try_divide(remaining_budget, F.sum(when(~is_saturated, col("share"))))
        )
        axis_stats = levels.groupBy("axis").agg(rate, count_if(is_saturated)).collect()
        prev_n_saturated = n_saturated
        n_saturated = sum(count for _, _, count in axis_stats)
        if n_saturated == prev_n_saturated:
            return levels.withColumn("wanted", least(allocation, "tokens"))
        for axis, new_rate, _ in axis_stats:
            rates[axis] = max(rates[axis], new_rate)


def _with_targets(cells: DataFrame, level_targets: Sequence[DataFrame]) -> DataFrame:
    """Return ``cell, tokens``, the token targets of its levels (``wanted``) and a ``weight`` of 1."""
    target_cols = [f"wanted_{axis}" for axis in range(len(level_targets))]
    for axis, (axis_targets, name) in enumerate(zip(level_targets, target_cols)):
        keyed = cells.withColumn("value", col("cell")[axis])
        cells = null_safe_join(keyed, axis_targets.toDF("value", name), ["value"])
    targets = array(target_cols).alias("wanted")
    return cells.select("cell", "tokens", targets, lit(1.0).alias("weight"))


def _rake_axis(axis: int, cells: DataFrame) -> DataFrame:
    """Scale the weights of every level of one dimension towards its target."""
    target = F.max(col("wanted")[axis])
    # Saturated cells are already sampled in full, so the others must cover any shortfall.
    saturated_tokens = F.sum(when(col("weight") >= 1, col("tokens")).otherwise(0))
    factor = (
        when(_expected_sampled_tokens() == 0, 1.0)
        .when(target >= F.sum("tokens"), _MAX_WEIGHT)
        .when(
            target > _expected_sampled_tokens(),
            try_divide(
                target - saturated_tokens, _expected_sampled_tokens() - saturated_tokens
            ),
        )
    )
    keyed = cells.withColumn("value", col("cell")[axis])
    factors = keyed.groupBy("value").agg(
        coalesce(factor, target / _expected_sampled_tokens()).alias("factor")
    )
    weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
    scaled = null_safe_join(keyed, factors, ["value"]).withColumn("weight", weight)
    return scaled.select(cells.columns)


def _rake_summary(
    heaviest: Sequence[Shares], budget: float, cells: DataFrame
) -> DataFrame:
    """Rake blocks of cells to convergence on the driver, then scale each cell by its block's factor.

    Blocks are keyed by one of the ``heaviest`` levels (or a catch-all) per dimension and one of four
    weight buckets around the cap, so the number of blocks does not grow with the corpus.
    """
    level_indices = [
        _value_index(col("cell")[axis], list(axis_targets))
        for axis, axis_targets in enumerate(heaviest)
    ]
    weight_bucket = sum((col("weight") >= edge).cast("int") for edge in (0.8, 1, 1.25))
    keyed = cells.withColumn("block", array(*level_indices, weight_bucket))
    mean_weight = try_divide(F.sum(col("tokens") * col("weight")), F.sum("tokens"))
    summary = keyed.groupBy("block").agg(
        F.sum("tokens"), coalesce(mean_weight, avg("weight"))
    )
    blocks, tokens, old_weights = summary.toArrow().columns

    levels = (
        pc.list_flatten(blocks).to_numpy().reshape(-1, len(level_indices) + 1).T[:-1]
    )
    top_targets = [list(axis_targets.values()) for axis_targets in heaviest]
    targets = [
        np.array([*axis_targets, max(budget - sum(axis_targets), 0)])
        for axis_targets in top_targets
    ]
    old_weights = old_weights.to_numpy()
    new_weights, _ = rake(tokens.to_numpy(), levels, targets, old_weights)
    factors = np.divide(
        new_weights, old_weights, out=np.ones(len(new_weights)), where=old_weights > 0
    )

    block_factors = cells.sparkSession.createDataFrame(
        pa.table({"block": blocks, "factor": factors})
    )
    weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
    scaled = keyed.join(broadcast(block_factors), "block").withColumn("weight", weight)
    return scaled.select(cells.columns)


def _max_marginal_error(cells: DataFrame) -> float:
    """Sum the absolute token error over each dimension's levels and return the largest total."""
    error = F.abs(_expected_sampled_tokens() - F.max(col("wanted")[col("axis")])).alias(
        "miss"
    )
    axis_errors = (
        _aggregate_by_level(cells, error).groupBy("axis").sum("miss").collect()
    )
    return max((total for _, total in axis_errors), default=0.0)


def _build_cells_and_levels(
    work: Workspace,
    docs: DataFrame,
    dimensions: Sequence[str],
    targets: Mapping[str, Shares],
    flatten: float,
) -> tuple[DataFrame, DataFrame]:
    """Build the cell and level tables with eligible ``tokens`` and each level's target ``share``."""
    is_eligible = lit(True)
    share = F.pow(F.sum("held"), flatten)
    for name, shares in targets.items():
        axis = dimensions.index(name)
        is_eligible &= _lookup_share(col("cell")[axis], shares) > 0
        share = when(
            col("axis") == axis, _lookup_share(col("value"), shares)
        ).otherwise(share)
    cells = work.write(
        docs.select(_cell_key(docs, dimensions).alias("cell"), "n_tokens")
        .groupBy("cell")
        .agg(F.sum(greatest("n_tokens", lit(0))).cast("double").alias("held"))
        .withColumn("tokens", when(is_eligible, col("held")))
    )
    agg_exprs = zeroifnull(F.sum("tokens")).alias("tokens"), share.alias("share")
    return cells, work.write(_aggregate_by_level(cells, *agg_exprs))


@dataclass(frozen=True)
class SamplingMix:
    """Calibrated sampling probabilities, as a table of ``cell, probability``."""

    dimensions: Sequence[str]
    probabilities: DataFrame
    miss: float  # largest marginal error of any dimension, as a fraction of all tokens


def fit_mix(
    docs: DataFrame,
    targets: Mapping[str, Shares] | None = None,
    keep_share: float = 0.5,
    dimensions: Sequence[str] = DIMENSIONS,
    flatten: float = 0.5,
    summary_cells: int = SUMMARY_CELLS,
) -> SamplingMix:
    """Calibrate probabilities that keep ``keep_share`` of ``n_tokens`` in the target proportions.

    ``targets`` gives relative weights for the values of a dimension; unlisted values are not
    sampled. In a dimension without targets, each value is weighted by its token share raised to the
    power ``flatten``. Null is treated as a regular value, and null token counts as 0. Sampling is
    without replacement, so a level with too few tokens is kept in full and its shortfall is
    redistributed to the others. Conflicting targets are fitted as closely as possible, with a
    warning. ``summary_cells`` limits the size of the summary used to speed up convergence and does
    not affect the targets.
    """
    targets = targets or {}
    axes = range(len(dimensions))
    if (
        not 0 <= keep_share <= 1
        or not dimensions
        or set(targets).difference(dimensions)
    ):
        raise ValueError(
            "keep_share must lie in [0, 1], and targets must name dimensions"
        )
    with Workspace(docs.sparkSession) as work:
        cells, levels = _build_cells_and_levels(
            work, docs, dimensions, targets, flatten
        )
        total_tokens, eligible_tokens = (
            cells.agg(F.sum("held"), F.sum("tokens")).fillna(0).first()
        )
        budget = min(keep_share * total_tokens, eligible_tokens)
        levels = _allocate_token_budget(levels, len(axes), budget)
        level_targets = [
            levels.filter(col("axis") == axis).select("value", "wanted")
            for axis in axes
        ]
        top_k = max(round(summary_cells ** (1 / len(axes))) - 1, 0)
        top_targets = [
            dict(df.orderBy(desc("wanted"), "value").take(top_k))
            for df in level_targets
        ]
        sweep_steps = [partial(_rake_axis, axis) for axis in axes]
        sweep_steps.append(partial(_rake_summary, top_targets, budget))

        cells, error = (
            work.write(_with_targets(cells.dropna(subset="tokens"), level_targets)),
            math.inf,
        )
        while True:
            for step in sweep_steps:
                prev_cells, cells = cells, work.write(step(cells))
                work.free(prev_cells)
            prev_error, error = error, _max_marginal_error(cells) / max(total_tokens, 1)
            if not TOLERANCE < error < _STALL_RATIO * prev_error:
                break
        # Round away floating-point noise from the nondeterministic summation order across tasks.
        probability = F.round(least("weight", lit(1.0)), 12).alias("probability")
        probabilities = materialise(cells.select("cell", probability))
    if error > 1e-3:
        warnings.warn(
            f"the targets conflict: {error:.1%} of the tokens miss them", stacklevel=2
        )
    return SamplingMix(dimensions, probabilities, error)


def sample_mix(docs: DataFrame, mix: SamplingMix, seed: int = 0) -> DataFrame:
    """Add or overwrite each document's sampling ``probability`` and ``sampled`` flag.

    The random draw depends only on the seed, id and text, so task retries and reruns produce the
    same sample and duplicate rows are kept or dropped together. Cells not seen during fitting are
    not sampled. The probability table is materialised, so Spark broadcasts it if it is small enough.
    """
    docs = docs.drop("probability", "sampled").alias("docs")
    cell_probs = mix.probabilities
    probability = coalesce(cell_probs["probability"], lit(0.0)).alias("probability")
    return (
        docs.join(
            cell_probs, _cell_key(docs, mix.dimensions) == cell_probs["cell"], "left"
        )
        .select("docs.*", probability)
        .withColumn(
            "sampled", uniform(lit(seed), "doc_id", "text") < col("probability")
        )
    )

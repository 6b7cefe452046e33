"""Sample a corpus to match target token shares by source, language, topic or any other columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    expr,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cardfolio.functions.hashing import DEFAULT_SEED
from cardfolio.llm.steps import evaluate_once, store, stored
from cardfolio.llm.text import extract_words
from cardfolio.operators.joins import lookup_join

_log = logging.getLogger(__name__)

# Raking uses window functions in a single task up to this many cells, and joins above it; the results are the same.
_ONE_TASK_CELLS = 100_000
_ITERATIONS_PER_CHECK = 5

# If the targets are infeasible, a fully sampled cell's factor would grow without bound; this cap keeps it finite.
_MAX_SCALING_FACTOR = 1e6


@dataclass(frozen=True)
class Margin:
    """A stratification variable and the target share of sampled tokens for each of its levels.

    level: The column name or expression to stratify by. Null and the empty string both map to the level "".
    weights: Relative targets by level, normalized over the levels that have tokens; unlisted levels get zero.
    exponent: Without weights, targets are proportional to each level's token count raised to this power:
        1 keeps the natural distribution and 0 makes it uniform.
    max_lift: Without weights, caps each level's sampling rate at this multiple of the largest level's rate.
    """

    level: str | Column
    weights: Mapping[str, float] | None = None
    exponent: float = 0.7
    max_lift: float = 2.0

    def weight(self, level: Column, tokens: Column, max_tokens: int) -> Column:
        if self.weights is None:
            return tokens * least(
                F.pow(max_tokens / tokens, 1 - self.exponent), lit(self.max_lift)
            )
        if not self.weights or min(self.weights.values()) < 0:
            raise ValueError("Give at least one weight, and no negative one.")
        weight_map = create_map(
            *(
                lit(item)
                for name, share in self.weights.items()
                for item in (name, float(share))
            )
        )
        return coalesce(try_element_at(weight_map, level), lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """The target margins and the ``fraction`` of all tokens to sample.

    Sampling is without replacement, so the sample shrinks if a level has too few tokens for its share. Raking stops
    when every level's relative error is within ``tolerance``, or with a warning after ``max_sweeps`` iterations.
    """

    margins: Sequence[Margin]
    fraction: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int = 40
    seed: int = DEFAULT_SEED


def vocabulary_topic(text: Column, num_topics: int = 8) -> Column:
    """Derive a topic id from the min-hash of a text's longer words, for corpora without a topic column.

    Texts with more vocabulary overlap are more likely to share a topic. Returns null if there are no such words.
    """
    hashes = transform(
        extract_words(text, r"[^\x00-\x40]{6,}+"), lambda word: xxhash64(word)
    )
    return pmod(array_min(hashes), lit(num_topics))


def _with_level_total(
    cells: DataFrame, name: str, value: Column, level_col: str, use_window: bool
) -> DataFrame:
    """Add the sum of ``value`` over all cells with the same ``level_col`` as column ``name``."""
    if use_window:
        return cells.coalesce(1).withColumn(
            name, F.sum(value).over(Window.partitionBy(level_col))
        )
    cells = store(cells.drop(name))
    return lookup_join(
        cells,
        store(cells.groupBy(level_col).agg(F.sum(value).alias(name))),
        level_col,
        spread_by="cell",
    )


def _with_token_targets(
    cells: DataFrame, mixture: Mixture, use_window: bool
) -> DataFrame:
    """For each margin n, add the cell's ``level_n`` and that level's target token count as ``goal_n``."""
    margin_indices = range(len(mixture.margins))
    cells = cells.withColumns({f"level_{n}": col("cell")[n] for n in margin_indices})
    for n in margin_indices:
        cells = _with_level_total(
            cells, f"supply_{n}", col("tokens"), f"level_{n}", use_window
        )
    max_tokens = (
        cells.agg(*(F.max(f"supply_{n}") for n in margin_indices)).fillna(0).first()
    )

    aggregates = [F.sum("tokens").alias("tokens")]
    for n, margin in enumerate(mixture.margins):
        cells = cells.withColumn(
            f"weight_{n}",
            margin.weight(col(f"level_{n}"), col(f"supply_{n}"), max_tokens[n]),
        )
        aggregates.append(expr(f"sum(weight_{n} * tokens / supply_{n}) AS weights_{n}"))
        aggregates.append(
            expr(f"min(try_divide(supply_{n}, weight_{n})) AS scarcest_{n}")
        )
    totals = cells.agg(*aggregates).fillna(0).first()

    budget_limits = (
        totals[f"scarcest_{n}"] * totals[f"weights_{n}"] for n in margin_indices
    )
    budget = min(mixture.fraction * totals["tokens"], *budget_limits)
    targets = {
        f"goal_{n}": col(f"weight_{n}") * budget / (totals[f"weights_{n}"] or 1)
        for n in margin_indices
    }
    return cells.withColumns(targets)


@stored
def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the sampling ``probability`` of each ``cell`` from its ``tokens`` by iterative proportional fitting.

    A cell is an array with one level per margin. For each margin in turn, every cell's factor is multiplied
    by the ratio of its level's target to its current expected token count. Probabilities are factors capped at 1,
    so the other cells of a level compensate for one that is fully sampled.
    """
    cells = store(cells.filter("tokens > 0"))
    use_window = cells.count() <= _ONE_TASK_CELLS
    cells = _with_token_targets(cells, mixture, use_window).withColumn(
        "factor", lit(float(mixture.fraction))
    )
    probability = least("factor", lit(1.0))
    for iteration in range(1, mixture.max_sweeps + 1):
        cells = cells.withColumn("miss", lit(0.0))
        for n in range(len(mixture.margins)):
            cells = _with_level_total(
                cells, "drawn", col("tokens") * probability, f"level_{n}", use_window
            )
            ratio = f"coalesce(try_divide(goal_{n}, drawn), 1)"
            factor = f"least(factor * {ratio}, {_MAX_SCALING_FACTOR})"
            max_error = f"greatest(miss, abs({ratio} - 1))"
            cells = cells.withColumns({"factor": expr(factor), "miss": expr(max_error)})
        if iteration % _ITERATIONS_PER_CHECK == 0 or iteration == mixture.max_sweeps:
            cells = store(cells)
            if cells.filter(col("miss") > mixture.tolerance).isEmpty():
                break
    else:
        _log.warning(
            "The margins are not all met after %d sweeps; they may contradict.",
            mixture.max_sweeps,
        )
    return cells.select("cell", probability.alias("probability"))


def _profile_documents(
    docs: DataFrame, mixture: Mixture, passthrough_col: Column
) -> DataFrame:
    levels = (
        col(margin.level) if isinstance(margin.level, str) else margin.level
        for margin in mixture.margins
    )
    uniform_draw = pmod(xxhash64(lit(mixture.seed), "doc_id", "text"), lit(1 << 53)) / (
        1 << 53
    )
    return docs.select(
        passthrough_col,
        evaluate_once(
            array(*(coalesce(level.cast("string"), lit("")) for level in levels))
        ).alias("cell"),
        size(extract_words(col("text"))).cast("long").alias("n_tokens"),
        uniform_draw.alias("draw"),
    )


def _calibrate_profile(profile: DataFrame, mixture: Mixture) -> DataFrame:
    cells = rake(
        profile.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")), mixture
    )
    probability = when(col("n_tokens") > 0, col("probability")).otherwise(0.0)
    joined = lookup_join(profile, cells, "cell", spread_by="draw").withColumn(
        "probability", probability
    )
    return joined.withColumn("selected", col("draw") < col("probability"))


def calibrate(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's ``doc_id``, ``cell``, ``n_tokens``, sampling ``probability`` and ``selected`` flag.

    Tokens are the words of ``text``. A text that is null or has no words is never selected. Sampling uses a
    hash of the seed, id and text, so it is deterministic and allows null ids. Duplicate rows each count toward
    the token totals and are selected or rejected together.
    """
    profile = store(_profile_documents(docs, mixture, col("doc_id")))
    return _calibrate_profile(profile, mixture).select(
        "doc_id", "cell", "n_tokens", "probability", "selected"
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows that ``calibrate`` selects, with all their columns."""
    return (
        _calibrate_profile(
            _profile_documents(docs, mixture, struct("*").alias("row")), mixture
        )
        .filter("selected")
        .select("row.*")
    )

"""Mix sources to target weights and order the result by a training schedule.

Training time runs from 0 to 1. The integral of a source's schedule, scaled to its target, gives its
cumulative demand in words over time. The source's documents are read in a fixed random order, once
per *epoch*, and each is placed at the time when the demand reaches its midpoint.

All steps are DataFrame operations. Running sums are range-partitioned when a source is too large
for one task, and the number of sources is not assumed to be small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.frames import deduplicate_by_id
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import (
    with_global_row_number,
    with_running_sums_and_lags,
)
from quotemill.workspace import checkpoint

Recipe = Callable[[DataFrame], DataFrame]
"""Adds ``weight`` and ``schedule`` to a DataFrame of ``source`` and ``source_size``.

A source's share of the mix is proportional to its weight; null counts as 0. Its schedule is an
array of two or more relative rates, non-negative and not all 0, at evenly spaced times from the
start of training to the end. The rate is linearly interpolated between these points.
"""


def cyclic_weights(
    sources: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last.

    This recipe ramps each source's rate from 1 to its weight, so the end of training favours
    sources with higher weights.
    """
    numbered = with_global_row_number(sources, [col("source").asc_nulls_last()], "turn")
    weight = lit([float(w) for w in weights])[
        ((col("turn") - 1) % len(weights)).cast("int")
    ]
    new_columns = {"weight": weight, "schedule": array(lit(1.0), weight)}
    return numbered.withColumns(new_columns).drop("turn")


def plan_mix(
    docs: DataFrame,
    recipe: Recipe = cyclic_weights,
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Plan how often and when each document is sampled.

    The mix has ``share`` times the words of the corpus. Each source's target is capped at
    ``max_epochs`` times its size; the excess is redistributed by weight. Documents are never split.
    When the next one would overshoot the target, the shortest remaining documents fill the gap, so
    a source misses its target by at most half of one such document.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``, ``taken``
    and ``positions``, the training times at which the document is sampled. Null counts as its own
    source. A null or empty text has size 0 and is never sampled. Rows with a null id are dropped,
    and duplicate ids keep the row with the greatest text. Other columns are ignored.
    """
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
    docs = deduplicate_by_id(
        docs.select("doc_id", "text", "source"), "doc_id", ["text", "source"]
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("source_key")
    doc_sizes = docs.select("doc_id", source_key, word_count.cast("long").alias("size"))
    cumulative = _add_cumulative_words(doc_sizes, "words_so_far")

    sources = cumulative.groupBy("source_key.source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _with_targets(recipe(checkpoint(sources)), share, max_epochs)
    targets = targets.select(
        "*", source_key, _integrate_schedule(col("schedule")).alias("demand")
    )

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    full_epochs = floor(target / greatest(source_size, lit(1))).cast("int")
    remainder = target - full_epochs * source_size
    last_epoch = lookup_join(
        cumulative,
        targets.select("source_key", remainder.alias("room")),
        ["source_key"],
    )
    shortest_first = when(col("words_so_far") > col("room"), size).otherwise(0)
    cumulative = _add_cumulative_words(last_epoch, "last_words_so_far", shortest_first)

    midpoint, last_midpoint = (
        col(c) - size / 2 for c in ("words_so_far", "last_words_so_far")
    )
    n_samples = when(
        size > 0, full_epochs + (last_midpoint < remainder).cast("int")
    ).otherwise(0)
    positions = transform(
        F.slice(
            array_append(array_repeat(midpoint, full_epochs), last_midpoint),
            1,
            n_samples,
        ),
        lambda offset, epoch: _invert_cumulative_demand(
            (offset + epoch * source_size) / target
        ),
    )
    plan_columns = [(n_samples * size).alias("taken"), positions.alias("positions")]
    base_columns = ["doc_id", "source", "size", "source_size", "target"]
    return lookup_join(cumulative, targets, ["source_key"]).select(
        *base_columns, *plan_columns
    )


def _add_cumulative_words(
    df: DataFrame, output_col: str, *priority: Column
) -> DataFrame:
    """Add an inclusive running word count per source, ordered by ``priority``, then by id hash."""
    order = [*priority, xxhash64("doc_id"), "doc_id"]
    return with_running_sums_and_lags(
        df, ["source_key"], order, sums={output_col: col("size")}
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Return a plan's samples, range-sorted: ``step`` (from 1), ``doc_id`` and ``position``.

    Ties on position are broken by ``doc_id``.
    """
    samples = plan.select("doc_id", explode("positions").alias("position"))
    return with_global_row_number(samples, ["position", "doc_id"], "step")


def build_mixed_corpus(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per planned sample, range-sorted in training order."""
    docs = deduplicate_by_id(docs, "doc_id", ["text", "source"])
    selected = plan.filter(col("taken") > 0).select("doc_id", "positions")
    joined = docs.select("doc_id", struct("*").alias("document")).join(
        selected, "doc_id"
    )
    samples = joined.select(
        "doc_id", "document", explode("positions").alias("position")
    )
    return samples.orderBy("position", "doc_id").select("document.*")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target``: ``weight`` times a common scale factor, limited to the source's cap.

    Sources reach their caps in order of cap per weight. Assuming that only the first k are capped
    gives a lower bound on the scale that is exact for the right k, so take the maximum over all k.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    sources = checkpoint(sources.withColumn("weight", greatest(weight, lit(0.0))))
    total_words, total_cap = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, cap))
    ).first()
    weighted = sources.filter(weight > 0).withColumn("everything", lit(0))
    cap_ratio_desc = [(cap / weight).desc(), "source"]
    sums = {"open_caps": cap, "open_weight": weight}
    candidates = with_running_sums_and_lags(
        weighted, ["everything"], cap_ratio_desc, sums
    )
    remaining_budget = col("open_caps") + (
        share * (total_words or 0) - (total_cap or 0)
    )
    (scale,) = candidates.agg(F.max(remaining_budget / col("open_weight"))).first()
    target = least(cap, weight * (scale or 0.0)).alias("target")
    return sources.select("source", "source_size", "schedule", target)


def _integrate_schedule(schedule: Column) -> Column:
    """Return the cumulative trapezoidal integral of a schedule, assuming unit spacing."""
    return aggregate(
        sequence(lit(1), F.size(schedule) - 1),
        array(lit(0.0)),
        lambda areas, i: array_append(
            areas, areas[i - 1] + (schedule[i - 1] + schedule[i]) / 2
        ),
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Invert the cumulative demand, which is quadratic between two points of the schedule."""
    rates, demand = col("schedule"), col("demand")
    n_segments = F.size(rates) - 1
    target_area = fraction * demand[n_segments]
    segment = (
        least(F.size(F.filter(demand, lambda area: area < target_area)), n_segments) - 1
    )
    remainder = target_area - demand[segment]
    rate = rates[segment]
    next_rate = rates[segment + 1]
    target_rate = sqrt(
        greatest(rate * rate + 2 * (next_rate - rate) * remainder, lit(0.0))
    )
    return (segment + 2 * remainder / (rate + target_rate)) / n_segments

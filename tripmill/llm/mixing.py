"""Weighted source mixing, as a curriculum in which each source's share changes during training.

Training runs from position 0 to position 1. A source's weight sets its total word count, and its schedule sets how
those words are distributed over training. Integrating the schedule gives the source's cumulative demand. Its
documents are shuffled and repeated for further epochs if needed, and each is positioned where the cumulative demand
reaches its midpoint. Only built-in functions are used, and no source is ever collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripmill.llm.columns import (
    bind_once,
    unique_column_name,
    text_or_empty,
    extract_words,
)
from tripmill.llm.queues import Queue
from tripmill.operators.ordering import assign_range_slices
from tripmill.workspace import stage

BUDGET = 1.5
MAX_EPOCHS = 2

Schedule = Sequence[float]

# A schedule lists relative weights at evenly spaced positions, from the start of training to its end.
CONSTANT_SCHEDULE: Schedule = (1.0, 1.0)
DECAY_SCHEDULE: Schedule = (1.5, 1.0, 0.5)
RAMP_UP_SCHEDULE: Schedule = (0.25, 0.75, 2.25)


def assign_weights_round_robin(
    docs: DataFrame, cycle: Sequence[tuple[float, Schedule]]
) -> DataFrame:
    """Assign the (`weight`, `schedule`) pairs in `cycle` to sources round-robin, in code point order with null last."""
    order = [col("source").asc_nulls_last()]
    sources = stage(assign_range_slices(docs.select("source").distinct(), order))
    numbered = Queue([], ["slice"], order).with_sum_ahead(sources, "number", lit(1))
    choices = array(
        *(
            struct(
                lit(float(weight)).alias("weight"),
                lit([float(knot) for knot in knots]).alias("schedule"),
            )
            for weight, knots in cycle
        )
    )
    return numbered.select(
        "source", inline(array(choices[(col("number") % len(cycle)).cast("int")]))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keep_unread: bool = False,
) -> DataFrame:
    """Build the training stream, with one row per read of a document, range-sorted by `position`.

    `weights` has one row per `source`, with its `weight` and `schedule`; missing sources get weight zero.
    The sources share `budget` times the corpus word count, and none is read more than `max_epochs` times.
    Documents are never split, so a source misses its target by at most half a document. Added columns are
    `size` (words), `source_size`, `target`, `reads` (total for the document), `epoch` (from 0) and `position`.

    A null source is treated as its own source. Null and empty texts have size 0 and are not read. With
    `keep_unread`, unread documents appear once at the end, with a null epoch and position. Duplicate rows count as
    separate documents. Ties are broken by source and id, and the result depends only on the rows and `seed`.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            f"the budget must be at least 0 and the epochs at least 1, not {budget} and {max_epochs}"
        )
    hash_col, plan_col, offset_col = (
        unique_column_name(docs, name) for name in ("lot", "plan", "ahead")
    )
    word_count = F.size(extract_words(text_or_empty())).cast("long")
    sized_docs = docs.withColumns(
        {"size": word_count, hash_col: xxhash64("doc_id", "text", lit(seed))}
    )
    size = col("size")
    queue = Queue.by_lot(docs.sparkSession, col(hash_col), ["source"])

    subtotals = stage(queue.subtotals(sized_docs, size))
    sources = subtotals.groupBy("cell.source").agg(
        F.sum("subtotal").alias("source_size")
    )
    plans = compute_source_targets(sources, weights, budget, max_epochs).withColumn(
        "demand", _integrate_schedule(col("schedule"))
    )
    subtotals_with_plans = subtotals.join(plans, expr("cell.source <=> source")).select(
        "cell",
        "subtotal",
        "source_size",
        "target",
        struct("schedule", "demand").alias(plan_col),
    )
    with_offsets = queue.with_sum_ahead(
        sized_docs, offset_col, size, subtotals_with_plans
    )

    midpoint = col(offset_col) + size / 2
    source_size = col("source_size")
    target = col("target")
    reads = (
        when((size > 0) & (midpoint < target), ceil((target - midpoint) / source_size))
        .otherwise(0)
        .cast("int")
    )
    epochs = when(col("reads") > 0, sequence(lit(0), col("reads") - 1))
    epoch = explode_outer(epochs) if keep_unread else explode(epochs)
    stream = with_offsets.withColumn("reads", reads).withColumn("epoch", epoch)
    target_fraction = try_divide(col("epoch") * source_size + midpoint, target)
    positioned = stream.withColumn(
        "position",
        _invert_cumulative_demand(
            col(plan_col)["schedule"], col(plan_col)["demand"], target_fraction
        ),
    )
    return positioned.drop(plan_col, offset_col, hash_col).orderBy(
        col("position").asc_nulls_last(), "source", "doc_id"
    )


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add the `target` word count, `weight` and `schedule` to each (`source`, `source_size`) row.

    Targets are proportional to the weights but capped at `max_epochs` times the source's size. The excess is
    redistributed to the other sources by weight, until none exceeds its cap or all have reached it.
    """
    source_weights = weights.groupBy(col("source").alias("weighted")).agg(
        count("*").alias("rows"),
        F.max("weight").cast("double").alias("weight"),
        F.max("schedule").alias("schedule"),
    )
    is_valid = expr(
        "rows = 1 AND weight >= 0 AND weight < double('inf') AND size(schedule) > 1 AND array_max(schedule) > 0"
        " AND forall(schedule, knot -> knot >= 0 AND knot < double('inf'))"
    )
    joined = sources.join(source_weights, expr("source <=> weighted"), "left")
    staged = stage(
        joined.withColumn(
            "faulty", col("rows").isNotNull() & ~is_valid.eqNullSafe(True)
        )
    )
    total_words, has_invalid = staged.agg(
        F.sum("source_size"), bool_or("faulty")
    ).first()
    if has_invalid:
        raise ValueError(
            "each source takes one finite weight >= 0 and a schedule of two or more, not all zero"
        )

    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = staged.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            target = least(weight * words_per_weight, cap).alias("target")
            return staged.select(
                "source", "source_size", weight.alias("weight"), "schedule", target
            )
        words_per_weight = next_words_per_weight


def _integrate_schedule(schedule: Column) -> Column:
    """Return the cumulative area under a schedule at each knot, using the trapezoidal rule with unit spacing."""

    def append_area(areas: Column, index: Column) -> Column:
        return array_append(
            areas, areas[index - 1] + (schedule[index - 1] + schedule[index]) / 2
        )

    return aggregate(
        sequence(lit(1), array_size(schedule) - 1), array(lit(0.0)), append_area
    )


def _invert_cumulative_demand(
    schedule: Column, demand: Column, fraction: Column
) -> Column:
    """Return the position at which the piecewise quadratic cumulative demand reaches `fraction` of its total."""
    n_segments = array_size(schedule) - 1
    target_area = fraction * demand[n_segments]

    def solve_in_segment(segment: Column) -> Column:
        weight = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        remaining_area = target_area - demand[segment]
        root = sqrt(greatest(weight * weight + 2 * slope * remaining_area, lit(0.0)))
        return (
            segment + least(2 * remaining_area / (weight + root), lit(1.0))
        ) / n_segments

    return when(
        fraction > 0,
        bind_once(
            F.size(F.filter(demand, lambda area: area < target_area)) - 1,
            solve_in_segment,
        ),
    )

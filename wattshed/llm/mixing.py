"""Resample sources to target mixture weights using entropy balancing.

Among all sampling rates that meet each source's target word count, the mix uses those with the lowest relative entropy
to sampling every document once. These rates have the form ``min(max_copies, exp(tilt * size))``, with one tilt per
source that minimises the convex dual. Upsampling therefore repeats long documents first and downsampling drops them
first, which affects the fewest documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from wattshed.llm.corpus import WORDS, join_by_id, deduplicate_by_id
from wattshed.llm.steps import (
    constant_sql,
    checkpoint,
    checkpoint_narrow,
    unique_column_name,
    align_columns,
    with_group_totals,
    with_running_total,
)

# Rates are summed in fixed point, as multiples of 1 / _RATE_UNITS, so copy counts don't depend on summation order.
_RATE_UNITS = 2**24

# At this tilt, even a one-word document's rate rounds to zero in fixed point.
_MIN_TILT = -20.0

_MAX_NEWTON_STEPS = 100


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    ``weights`` has ``source`` and ``weight`` columns. A total of ``budget`` times the corpus word count is allocated
    to the sources by weight. Each target is capped at ``max_copies`` times the source's word count, and the excess
    is redistributed to the other sources.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target``, ``rate`` and ``copies``. Each
    source's rates meet its target within the relative ``tolerance``. After rounding to copies, the error is usually
    within the size of a short document, and never more than half the size of the longest.

    A null source is treated like any other, and a source without a positive weight has a target of zero. A null or
    empty text has size zero and keeps one copy. Ids are handled as in :func:`deduplicate_by_id`. Empty input returns
    no rows. Ties are broken by a hash of the id, so the plan is deterministic. Texts are never split or truncated,
    and other columns are ignored regardless of their names.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError(
            "A mix needs max_copies of at least 1 and a budget of at least 0."
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key_sql = "struct(source) AS origin"
    doc_sizes = checkpoint(
        deduplicate_by_id(docs).selectExpr(
            "doc_id", source_key_sql, f"bigint(size({WORDS})) AS size"
        )
    )
    histogram = checkpoint_narrow(
        doc_sizes.groupBy("origin", "size").agg(count("*").alias("documents"))
    )
    targets = _compute_targets(
        histogram, weights.selectExpr(source_key_sql, "weight"), budget, max_copies
    )
    tilts = _solve_dual(histogram, targets, max_copies, tolerance)
    doc_rates = doc_sizes.join(tilts, "origin").withColumn(
        "rate", expr(_sampling_rate_sql(max_copies))
    )
    return _correct_rounding_error(_round_systematically(doc_rates)).select(
        "doc_id", "origin.source", "size", "source_size", "target", "rate", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document according to its ``copies`` in ``plan``, preserving all columns."""
    copies_col = unique_column_name(docs, "copies")
    selected_docs = join_by_id(
        deduplicate_by_id(docs),
        plan.where("copies > 0").selectExpr("doc_id", f"copies AS {copies_col}"),
    )
    return align_columns(
        docs,
        selected_docs.withColumn(
            copies_col, expr(f"explode(sequence(1, {copies_col}))")
        ),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources of ``docs``, sorted by code point, nulls last."""
    ranked = with_running_total(
        docs.select("source").distinct(), "rank", lit(1), [asc_nulls_last("source")]
    )
    index_sql = f"int((rank - 1) % {len(pattern)})"
    return ranked.selectExpr(
        "source", f"{constant_sql(pattern, 'array<double>')}[{index_sql}] AS weight"
    )


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target by water-filling: scale all weights until capped sources' excess is reallocated."""
    positive_weights = (
        weights.where("weight > 0")
        .groupBy("origin")
        .agg(expr("double(max(weight)) AS weight"))
    )
    source_sizes = histogram.groupBy("origin").agg(
        expr("sum(size * documents) AS source_size")
    )
    sources = checkpoint_narrow(
        source_sizes.join(positive_weights, "origin", "left").fillna({"weight": 0.0})
    )

    max_target = max_copies * col("source_size")
    scale = 0.0
    n_capped = -1
    while True:
        is_capped = col("weight") * scale >= max_target
        state = sources.agg(
            count_if(is_capped).alias("n_capped"),
            (
                budget * F.sum("source_size")
                - F.sum(when(is_capped, max_target).otherwise(0))
            ).alias("rest"),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)")))
            .cast("double")
            .alias("weight"),
        ).first()
        if state.n_capped <= n_capped or not state.weight:
            return sources.select(
                "origin",
                "source_size",
                least(col("weight") * scale, max_target).alias("target"),
            )
        scale = state.rest / state.weight
        n_capped = state.n_capped


def _sampling_rate_sql(max_copies: int) -> str:
    return f"exp(least(tilt * size, ln({max_copies})))"


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, max_copies: int, tolerance: float
) -> DataFrame:
    """Add each source's ``tilt`` to ``targets``, solving for all sources at once with Newton's method.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal. Both are aggregated
    from the size histogram. Steps are taken on a log scale, falling back to bisection when a step would leave the
    interval that brackets the solution.
    """
    max_tilt = math.log(max_copies)
    state = targets.selectExpr(
        "*",
        f"""CASE WHEN target >= {max_copies} * source_size THEN {max_tilt}D WHEN target = 0 THEN {_MIN_TILT}D
            ELSE 0D END AS tilt""",
        f"{_MIN_TILT}D AS low",
        f"{max_tilt}D AS high",
    )
    expected_words_sql = f"documents * size * {_sampling_rate_sql(max_copies)}"
    terms = {
        "taken": expected_words_sql,
        "curvature": f"IF(tilt * size <= {max_tilt}D, {expected_words_sql} * size, 0)",
    }
    # Sum as decimals so the result doesn't depend on summation order.
    aggregates = [
        expr(f"double(sum(CAST({term} AS decimal(38,9)))) AS {name}")
        for name, term in terms.items()
    ]
    converged_sql = f"abs(taken - target) <= greatest({tolerance}D * target, 1e-8D * source_size, 1e-3D)"
    newton_sql = "tilt + try_divide(taken * ln(try_divide(target, taken)), curvature)"
    next_tilt_sql = f"IF(solved, tilt, IF({newton_sql} > low AND {newton_sql} < high, {newton_sql}, (low + high) / 2))"
    for _ in range(_MAX_NEWTON_STEPS):
        totals = (
            histogram.join(state, "origin").groupBy(*state.columns).agg(*aggregates)
        )
        totals = checkpoint_narrow(totals.withColumn("solved", expr(converged_sql)))
        if totals.where("NOT solved").count() == 0:
            return totals.select(*targets.columns, "tilt")
        bracketed = totals.withColumns(
            {
                "low": expr("IF(taken < target, tilt, low)"),
                "high": expr("IF(taken > target, tilt, high)"),
            }
        )
        state = bracketed.withColumn("tilt", expr(next_tilt_sql)).select(*state.columns)
    raise RuntimeError(f"The mix's rates didn't converge in {_MAX_NEWTON_STEPS} steps.")


def _round_systematically(doc_rates: DataFrame) -> DataFrame:
    """Add ``copies`` by systematic rounding: each document gets the increase in the rounded cumulative rate.

    Documents are sorted by descending size, so rounding one up is offset by rounding down another of similar size.
    """
    quantised = doc_rates.withColumn(
        "units", expr(f"bigint(round(rate * {_RATE_UNITS}))")
    )
    sort_keys = [desc("size"), xxhash64("doc_id"), "doc_id"]
    cumulative = with_running_total(
        quantised, "summed", col("units"), sort_keys, ["origin"]
    )
    rounding_offset = _RATE_UNITS // 2
    copies_sql = f"(summed + {rounding_offset}) DIV {_RATE_UNITS} - (summed - units + {rounding_offset}) DIV {_RATE_UNITS}"
    return checkpoint_narrow(
        cumulative.withColumn("copies", expr(f"int({copies_sql})")).drop("summed")
    )


def _correct_rounding_error(rounded: DataFrame) -> DataFrame:
    """Offset the rounding error from long documents by rounding the source's shortest documents the opposite way."""
    residual = expr("max(target) - sum(size * copies) AS gap")
    is_adjustable = expr(
        f"size > 0 AND size < 2 * abs(gap) AND (units - copies * {_RATE_UNITS}L) * gap > 0"
    )
    with_residual = checkpoint_narrow(with_group_totals(rounded, "origin", residual))
    candidates = with_running_total(
        with_residual.where(is_adjustable),
        "moved",
        col("size"),
        ["size", "doc_id"],
        ["origin"],
    )
    adjusted_copies = expr(
        "copies + IF(moved - size / 2 < abs(gap), int(sign(gap)), 0)"
    )
    return with_residual.where(~is_adjustable).unionByName(
        candidates.withColumn("copies", adjusted_copies).drop("moved")
    )

"""Resample sources to target weights, with a cap on the number of epochs per source.

Only sizes and random sampling keys are aggregated. The result is a plan with one row per source,
from which each document's copy count is derived, so a skewed source costs no more than any other.
No Python runs on the executors, and the sources are never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from polycaption.functions.columns import require_columns
from polycaption.functions.keys import composite_key
from polycaption.llm.order_minhash import WORD
from polycaption.llm.rows import text_or_empty, unpack_row, row_struct
from polycaption.operators.joins import lookup_join
from polycaption.operators.ranking import with_rank
from polycaption.sources.scratch import StoredTable, materialize

# Sampling keys (``draw``) are bucketed into bands by their high bits, so only one band per source
# has to be sorted.
BAND_BITS = 12


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(WORD)).cast("long")


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with nulls last."""
    sources = docs.select("source", isnull("source").alias("is_null")).distinct()
    cycle_index = (col("position") % len(weight_cycle)).cast("int")
    weight = lit([float(value) for value in weight_cycle])[cycle_index]
    return with_rank(sources, ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add per-row ``size`` and ``copies``, and per-source ``source_size`` and ``target``.

    ``water_fill`` allocates ``budget`` (default: the corpus size) across the sources. ``size``
    defaults to the word count. A target of 2.3 epochs includes every document twice, then adds a
    third copy of documents in seeded random order while they fit. Finally, the document that best
    fills the remaining gap is added, so the error is at most half a document and usually far less.
    The sample is independent of partitioning.

    Null is treated as a regular source, and null or negative sizes as 0. A source gets no copies if
    its size is 0 or it has no positive weight in the ``(source, weight)`` table. Multiple weights
    for a source are summed. Rows with the same source and id are sampled together.
    """
    require_columns(docs, "doc_id", "source")
    require_columns(weights, "source", "weight")
    source_key = composite_key(["source"]).alias("source")
    sized_df = docs.select(
        source_key,
        greatest((word_count() if size is None else size).cast("long"), lit(0)).alias(
            "size"
        ),
        shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1).alias("draw"),
        row_struct(),
    )
    draws_df = materialize(sized_df.drop("row")).rows
    source_weights = weights.groupBy(source_key).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    source_sizes = draws_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(
        source_sizes.join(source_weights, "source", "left"), budget, max_epochs
    )
    full_epochs = expr("int(nvl(floor(try_divide(target, source_size)), 0)) AS epochs")
    plan = targets.select("source", "source_size", "target", full_epochs)
    plan = materialize(
        plan.rows.join(_allocate_fractional_epochs(draws_df, plan), "source", "left")
    )
    return unpack_row(
        lookup_join(sized_df, plan, "source"),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=expr("epochs + if(draw < first_left OR draw = filler, 1, 0)"),
    )


def explode_epochs(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", expr("explode(sequence(0, copies - 1))")
    )


def water_fill(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> StoredTable:
    """Add a ``target`` column, computed from ``source_size`` and ``weight`` by water-filling.

    The budget is allocated in proportion to weight. Each source is capped at ``max_epochs`` times
    its size, and the excess is redistributed by weight until no source exceeds its cap. If the
    budget exceeds the combined caps of the weighted sources, each is allocated its cap.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative"
        )
    sources_table = materialize(sources)
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    if budget is None:
        budget = sources_table.rows.agg(F.sum("source_size")).first()[0] or 0
    # The water level is the target per unit weight. It never falls, so capped sources stay capped.
    level, prev_n_uncapped = 0.0, None
    while True:
        is_capped = weight * level > cap
        n_uncapped, uncapped_weight, capped_total = (
            sources_table.rows.filter(weight > 0)
            .agg(
                count_if(~is_capped),
                F.sum(when(~is_capped, weight)),
                F.sum(when(is_capped, cap)),
            )
            .first()
        )
        if n_uncapped in (0, prev_n_uncapped):
            return sources_table.select("*", least(weight * level, cap).alias("target"))
        level = max(level, (budget - (capped_total or 0)) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _allocate_fractional_epochs(draws_df: DataFrame, plan: StoredTable) -> DataFrame:
    """Select each source's draws for an extra copy: those below ``first_left``, plus ``filler``."""
    fill_error = F.abs(col("size") - col("gap"))
    best_fit_draw = F.min(when(fill_error < col("gap"), struct(fill_error, "draw")))[
        "draw"
    ]
    return (
        lookup_join(
            draws_df,
            materialize(_find_epoch_cutoffs(draws_df, plan)),
            "source",
            "inner",
        )
        .filter("draw >= first_left")
        .groupBy("source", "first_left", "gap", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "first_left")
        .agg(best_fit_draw.alias("filler"))
    )


def _find_epoch_cutoffs(draws_df: DataFrame, plan: StoredTable) -> DataFrame:
    """Find each source's first draw to exceed its fractional epoch, and the remaining ``gap``."""
    shift = 63 - BAND_BITS
    banded_df = draws_df.withColumn("band", shiftright("draw", shift))
    remaining_targets = plan.select(
        "source", expr("target - epochs * source_size AS wanted")
    )

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    cutoff_bands = materialize(
        banded_df.groupBy("source", "band")
        .agg(F.sum("size").alias("size"))
        .join(remaining_targets.for_join(), "source")
        .filter("wanted > 0")
        .withColumn("wanted", col("wanted") - sum_preceding_sizes("band"))
        .filter("wanted >= 0 AND wanted < size")
        .drop("size")
    )
    return (
        banded_df.join(cutoff_bands.for_join(), ["source", "band"])
        .groupBy("source", "band", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("gap", col("wanted") - sum_preceding_sizes("draw"))
        .filter("gap >= 0 AND gap < size")
        .selectExpr("source", "draw AS first_left", "gap")
    )

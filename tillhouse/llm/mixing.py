"""Mixing sources to target weights by capped water-filling, in built-in operators only.

A budget of words is shared out by weight. A source whose share would repeat it more than
``max_epochs`` times is clamped there, and the excess is shared among the others, again by weight,
until no share is too large. Each source is then repeated a whole number of times, and a seeded
sample of its documents makes up the remaining fraction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.documents import word_count
from tillhouse.operators.joins import column, lookup, make_unique_column_name
from tillhouse.operators.ranking import number_rows
from tillhouse.runtime import materialize

# Adds a ``weight`` to a table of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weights by the name of the source."""

    def weigh(sources: DataFrame) -> DataFrame:
        weight = when(lit(False), default)
        for source, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(source), value)
        return sources.withColumn("weight", weight.otherwise(default))

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """The weights of ``cycle``, over and over, for the sources in order with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [asc_nulls_last("source")], "position")
        place = ((col("position") - 1) % len(cycle)).cast("int")
        return numbered.withColumn(
            "weight", lit([float(value) for value in cycle])[place]
        )

    return weigh


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to a table of ``source_size`` and ``weight``.

    The budget is ``budget_share`` of all sizes. Every pass is one aggregation over the sources
    that raises the level, the words per unit of weight. A null or negative weight counts as 0. If
    even the caps cannot hold the budget, every source with a weight gets its cap.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level, clamped_before = 0.0, None
    while True:
        is_clamped = (weight > 0) & (weight * level >= cap)
        clamped, clamped_size, free_weight, size = sources.agg(
            count_if(is_clamped),
            F.sum(when(is_clamped, col("source_size")).otherwise(0)),
            F.sum(when(~is_clamped, weight)),
            F.sum("source_size"),
        ).first()
        if clamped == clamped_before or not free_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(
            level, (budget_share * size - max_epochs * clamped_size) / free_weight
        )
        clamped_before = clamped


def plan_mix(
    docs: DataFrame,
    weights: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size`` in words, the ``source_size`` and ``target`` of the source, and ``copies``.

    For the fraction of an epoch, a source's documents are taken in a seeded order up to the point
    nearest to the target. So the source misses it by half a document at most, and the result does
    not depend on partitioning. Texts stay where they are; only that point is joined to them.

    A null source is a source like any other. A null or blank text has size 0 and is repeated like
    its neighbours, but a source without any words gets no copies. Rows that agree in id and text
    count each towards the sizes and get the same number of copies. An empty table gives an empty
    result. Other columns are kept, unless they have the name of one that is added.
    """
    if budget_share < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be 1, 2, 3, ..."
        )
    size = word_count(column(text_col))
    draw = xxhash64(lit(seed), column(id_col), column(text_col))
    # Inside a struct, null is a key like any other.
    origin = struct(column(source_col).alias("source"))
    draws = materialize(
        docs.groupBy(origin.alias("origin"), draw.alias("draw")).agg(
            F.sum(size).alias("size")
        )
    )
    queue = materialize(
        number_rows(draws, ["origin", "draw"], "place", running={"end": "size"})
    )
    sources = queue.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.min(expr("end - size")).alias("start")
    )
    weighted = materialize(weights(sources.select("*", "origin.source")))
    epochs = floor(coalesce(try_divide("target", "source_size"), lit(0)))
    quotas = water_fill(weighted, budget_share, max_epochs).withColumn("epochs", epochs)
    stops = quotas.selectExpr(
        "origin", "start", "target - epochs * source_size AS rest"
    )
    last_draws = (
        lookup(queue, stops, ["origin"], "inner")
        .filter("end - start - size / 2 < rest")
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )

    key = make_unique_column_name("_origin", docs)
    quota = make_unique_column_name("_quota", docs)
    per_source = quotas.join(last_draws, "origin", "left").select(
        col("origin").alias(key),
        struct("source_size", "target", "epochs", "last_draw").alias(quota),
    )
    own = col(quota)
    added = {
        "size": size,
        "source_size": own["source_size"],
        "target": own["target"],
        "copies": (own["epochs"] + when(draw <= own["last_draw"], 1).otherwise(0)).cast(
            "int"
        ),
    }
    planned = lookup(docs.withColumn(key, origin), materialize(per_source), [key])
    return planned.withColumns(added).drop(key, quota)


def mix_sources(
    docs: DataFrame,
    weights: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as often as :func:`plan_mix` says."""
    named = {"doc_id": id_col, "text": text_col, "source": source_col}
    packed = docs.select(
        struct("*").alias("row"),
        *(column(name).alias(role) for role, name in named.items()),
    )
    planned = plan_mix(packed, weights, budget_share, max_epochs, seed)
    return planned.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )

"""Upsample and downsample documents so each source supplies its target share of training words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.steps import join_results, materialize
from lakeload.llm.words import WORD_PATTERN

_DRAW_BITS = 53


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return the word count per ``source`` as ``source_size``. Null is treated as its own source."""
    sizes = docs.groupBy("source").agg(
        F.sum(word_count(F.col("text"))).alias("source_size")
    )
    return materialize(sizes)


def with_round_robin_weights(
    sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[position % len(weights)]
    )


def plan_mix(
    sources: DataFrame, budget: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Compute a ``target`` word count and sampling ``rate`` from ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to the others by weight.
    A source with no words, or with a null or non-positive weight, gets a target of zero.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_repeats)).otherwise(0.0)
    # Water-filling: sources reach their caps in this order. Every split into capped and uncapped
    # sources gives a lower bound on the words per unit of weight, and the correct split attains it.
    cap_order = Window.orderBy(F.try_divide(cap, weight), "source")
    preceding_rows = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(all_rows) - F.coalesce(
            F.sum(used).over(preceding_rows), F.lit(0.0)
        )

    remaining_words = compute_remaining(F.col("source_size") * budget, cap)
    remaining_weight = compute_remaining(weight, weight)
    plan = (
        sources.select("source", "source_size", "weight")
        .withColumn("unit", F.try_divide(remaining_words, remaining_weight))
        .withColumn("target", F.least(cap, weight * F.max("unit").over(all_rows)))
        .withColumn(
            "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        )
    )
    return materialize(plan.drop("unit"))


def sample_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Join ``docs`` to ``plan`` by source and add each document's ``size`` and number of ``copies``.

    ``copies`` is the stochastically rounded rate: its floor, plus one with probability equal to its
    fractional part. Sampling uses a hash of ``seed``, id and text, so it is deterministic across
    reruns and task retries. Rows with a null id are sampled by text, and duplicate rows get the
    same count. Sources missing from ``plan`` get zero copies.
    """
    rates = plan.select("source", "source_size", "target", "rate")
    with_rates = join_results(docs, rates, source=F.col("source"))
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    base_copies = F.floor("rate")
    has_extra_copy = hash_bits / float(2**_DRAW_BITS) < F.col("rate") - base_copies
    copies = F.coalesce(base_copies + has_extra_copy.cast("int"), F.lit(0)).cast("int")
    return with_rates.withColumns({"size": word_count(F.col("text")), "copies": copies})


def mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of ``docs``, unchanged, the number of times given by :func:`sample_copy_counts`.

    Empty and null texts are also sampled at their source's rate. Empty input gives empty output.
    """
    passthrough_cols = [
        name for name in docs.columns if name not in ("doc_id", "text", "source")
    ]
    aliases = {name: f"carried_{i}" for i, name in enumerate(passthrough_cols)}
    sampled = sample_copy_counts(
        docs.toDF(*(aliases.get(name, name) for name in docs.columns)), plan, seed
    )
    repeated = sampled.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return repeated.select(
        *(F.col(aliases.get(name, name)).alias(name) for name in docs.columns)
    )

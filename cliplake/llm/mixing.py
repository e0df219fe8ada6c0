"""Mix sources to target weights, using quality-weighted sampling for partial epochs.

Each source contributes as many full epochs as fit in its target. The remainder is a weighted sample
without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is an exponential
draw divided by its quality, and documents are selected by ascending key until the target is met.

Only sizes and keys are shuffled, never the text, because each source's sample reduces to one cutoff
key. No single task has to process an entire large source or a very large number of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
)

from cliplake.llm.frames import (
    exponential_draw,
    join_lookup,
    text_or_empty,
    get_unused_column_name,
    word_count,
)
from cliplake.operators.combine import lookup_join
from cliplake.operators.sequences import OrderedGroups
from cliplake.storage import materialize

_MIN_QUALITY = 1e-9


def prose_quality() -> Column:
    """Return a weight from 0 to 1 that drops steeply as the ratio of markup and symbols rises."""
    text = text_or_empty()
    symbol_count = regexp_count(text, lit(r"[#*$%&|<>{}=!]"))
    return F.pow(1 - symbol_count / greatest(length(text), lit(1)), 8)


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that determine how many words to sample from each ``source``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total word budget is
    ``budget`` times the corpus word count. Each target is capped at ``max_epochs`` times its
    source's word count, and the excess is redistributed to the other sources by weight. ``quality``
    returns a document's sampling weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    quality: Callable[[], Column] = prose_quality
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                f"Weights are needed, and no amount can be negative: {self}"
            )


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies, taken`` for each document.

    ``taken`` is ``copies`` times ``size``. Documents are never split, so a source misses its target
    by at most half a document. The result depends only on ids, texts, quality scores and the seed.

    Null is treated as a separate source. Null and empty texts have size 0. Documents with a null,
    zero, negative or NaN quality are sampled last. Rows with equal keys, such as duplicates, are
    selected or skipped together. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = _compute_doc_sizes(docs, config)

    def build_allocation(quota: Column) -> Column:
        copies = _copies(quota, col("key"))
        return struct(
            quota["source_size"].alias("source_size"),
            quota["target"].alias("target"),
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )

    return join_lookup(
        doc_sizes,
        col("source"),
        _compute_source_quotas(doc_sizes, config),
        build_allocation,
    ).drop("key")


def mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Repeat each row by its ``copies`` count from :func:`plan_mix`, with columns unchanged."""
    copies_col = get_unused_column_name(docs, "_copies")
    docs_with_copies = join_lookup(
        docs,
        col("source"),
        _compute_source_quotas(_compute_doc_sizes(docs, config), config),
        lambda quota: struct(
            _copies(quota, _key(config)).cast("int").alias(copies_col)
        ),
    )
    return docs_with_copies.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(copies_col)


def _key(config: MixtureConfig) -> Column:
    quality = greatest(
        nanvl(config.quality().cast("double"), lit(0)), lit(_MIN_QUALITY)
    )
    return exponential_draw(lit(config.seed), col("doc_id"), text_or_empty()) / quality


def _compute_doc_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    doc_sizes = docs.select(
        "doc_id", "source", word_count().alias("size"), _key(config).alias("key")
    )
    return materialize(doc_sizes, "sizes")


def _copies(quota: Column, key: Column) -> Column:
    return quota["epochs"] + when(key <= quota["cutoff"], 1).otherwise(0)


def _compute_source_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and cutoff key for the partial epoch."""
    targets = materialize(_allocate_budget(doc_sizes, config), "targets")
    sizes_by_key = doc_sizes.groupBy("source", "key").agg(F.sum("size").alias("size"))
    cumulative_sizes = (
        OrderedGroups.by(sizes_by_key, ["source"], ["key"])
        .running_sums(filled=col("size"))
        .rows
    )
    cutoffs = (
        lookup_join(cumulative_sizes, targets, "source")
        .filter("filled - size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
    return materialize(lookup_join(targets, cutoffs, "source", "left"), "quotas")


def _allocate_budget(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the word budget by weight, subject to per-source caps (water-filling).

    Sources reach their caps in ascending order of cap / weight. For each source, capping all
    preceding ones gives a words-per-weight level that is at most the true level, so the maximum of
    these candidates is the true level.
    """
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    cap = when(col("weight") > 0, col("source_size") * float(config.max_epochs))
    sources = _assign_source_weights(source_sizes, config.weights).withColumn(
        "cap", cap.otherwise(0.0)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    ordered_sources = OrderedGroups.by(
        sources.filter("weight > 0"), [], [expr("cap / weight"), "source"]
    )
    running_totals = ordered_sources.running_sums(
        caps=col("cap"), weights=col("weight")
    ).rows
    candidate_levels = try_divide(
        config.budget * (total_words or 0) - expr("caps - cap"),
        (total_weight or 0.0) - expr("weights - weight"),
    )
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = least("cap", col("weight") * level)
    epochs = floor(target / greatest("source_size", lit(1)))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return lookup_join(sources, weights_df, "source", "left").fillna(
            {"weight": 0.0}
        )
    numbered_sources = (
        OrderedGroups.by(sources, [], [asc_nulls_last("source")]).numbered("place").rows
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    weight_array = array(*[lit(float(weight)) for weight in weights])
    return materialize(
        numbered_sources.withColumn("weight", get(weight_array, weight_index)).drop(
            "place"
        ),
        "sources",
    )

"""Greedy set cover of a large number of elements by a modest number of named sets."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, arrays_overlap, explode, get

from cliplake.functions.text import string_array
from cliplake.storage import cached

_LOOKAHEAD = 64


def greedy_set_cover(groups: DataFrame) -> list[tuple[str, int]]:
    """Return the sets in greedy order with their marginal gains, breaking ties by ascending name.

    A row of ``groups`` represents ``weight`` elements that belong to exactly the named ``sets``.

    Instead of one pass per selected set, each pass verifies a predicted order of the next sets.
    It counts the elements by the first predicted set that covers them, which yields every set's
    exact gain at each step up to the first misprediction. Only those counts are collected to the
    driver, and their size depends only on the number of sets.
    """
    selected: dict[str, int] = {}
    predicted_order: list[str] = []
    with cached(groups):
        while True:
            covered_by = _count_newly_covered(groups, list(selected), predicted_order)
            gains = sum(covered_by.values(), Counter())
            for predicted_set in [*predicted_order, None]:
                if not gains:
                    return list(selected.items())
                best_set = _select_best_set(gains)
                selected[best_set] = gains.pop(best_set)
                gains -= covered_by[best_set]
                if best_set != predicted_set:
                    break
            predicted_order = _estimate_greedy_order(gains, covered_by)


def _select_best_set(gains: Counter) -> str:
    return min(gains, key=lambda name: (-gains[name], name))


def _count_newly_covered(
    groups: DataFrame, selected: Sequence[str], predicted_order: Sequence[str]
) -> dict[str | None, Counter]:
    """Count each set's uncovered elements, grouped by the first predicted set that covers them."""
    totals = (
        groups.filter(~arrays_overlap("sets", string_array(selected)))
        .withColumn(
            "taker", get(array_intersect(string_array(predicted_order), "sets"), 0)
        )
        .select("taker", explode("sets").alias("name"), "weight")
        .groupBy("taker", "name")
        .sum("weight")
    )
    covered_by: dict[str | None, Counter] = defaultdict(Counter)
    for covering_set, name, element_count in totals.collect():
        covered_by[covering_set][name] = element_count
    return covered_by


def _estimate_greedy_order(
    gains: Counter, covered_by: Mapping[str | None, Counter]
) -> list[str]:
    """Estimate the greedy order, assuming each set covers the same elements as in the last pass."""
    order, gains = [], gains.copy()
    while gains and len(order) < _LOOKAHEAD:
        order.append(_select_best_set(gains))
        del gains[order[-1]]
        gains -= covered_by[order[-1]]
    return order

"""Scan documents for licenses with priority-ordered rules, using only Spark built-in functions.

A single pass over each document's words prefilters the rules: a rule runs only if all its keywords
are present, so most documents run none. The scan is a projection and needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from cliplake.functions.evaluation import let
from cliplake.llm.frames import (
    get_struct_fields,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from cliplake.llm.license_rules import BASE_RULES, RULES, LicenseRule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_TABLE_SCHEMA = (
    "array<struct<priority: int, base: boolean, label: string, confidence: double, "
    "keywords: array<string>, pattern: string>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add each document's ``detections``, its sorted ``labels`` and a ``score`` from 0 to 1.

    A detection has ``label, start, end, confidence``, with zero-based word offsets and an exclusive
    end. A word is a run of digits, letters and non-ASCII characters; ``n_words`` is the word count.
    Detections contained in another are suppressed first, followed by those that overlap a remaining
    detection from an earlier rule. ``base_detections`` holds all matches of ``BASE_RULES``, which
    are never suppressed. The labels and the score (the maximum confidence) come from both arrays.

    A null or empty text has no words, detections or labels, and scores 0. Rows are scanned
    independently, so duplicate rows get the same result. Existing columns with an output name are
    overwritten. Empty input returns no rows.
    """

    def scan_words(words: Column) -> Column:
        def build_result(hits: Column) -> Column:
            base_hits = F.filter(hits, lambda hit: hit["base"])
            candidate_hits = F.filter(hits, lambda hit: ~hit["base"])
            resolved_hits = let(
                let(candidate_hits, _drop_contained_matches),
                _resolve_overlaps_by_priority,
            )
            return struct(
                size(words).cast("long").alias("n_words"),
                _format_labeled_matches(base_hits).alias("base_detections"),
                _format_labeled_matches(resolved_hits).alias("detections"),
            )

        return let(_find_rule_matches(words, rules), build_result)

    lowercase_text = translate(
        text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    scanned = with_struct_fields(
        docs, let(regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0), scan_words)
    )
    all_detections = concat("base_detections", "detections")
    summary_cols = {
        "labels": sort_array(array_distinct(all_detections["label"])),
        "score": coalesce(array_max(all_detections["confidence"]), lit(0.0)),
    }
    return scanned.drop(*summary_cols).withColumns(summary_cols)


def _build_rule_table(rules: Sequence[LicenseRule]) -> Column:
    """Return the rules as an array literal, rewriting patterns to match index-prefixed words."""

    def build_entry(priority: int, rule: LicenseRule) -> dict:
        is_base = priority < 0
        pattern = (
            rule.pattern if is_base else rule.pattern.replace("license", "licen[cs]e")
        )
        indexed_pattern = pattern.replace(" ", r" \d++:")
        return {
            "priority": priority,
            "base": is_base,
            "label": rule.label,
            "confidence": rule.confidence,
            "keywords": rule.keywords,
            "pattern": rf" \d++:(?:{indexed_pattern})(?![^ ])",
        }

    entries = [
        build_entry(*ranked_rule)
        for ranked_rule in enumerate([*BASE_RULES, *rules], -len(BASE_RULES))
    ]
    return from_json(lit(json.dumps(entries)), _RULE_TABLE_SCHEMA)


def _find_rule_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all rule matches, sorted so that each follows any match that contains it."""
    keywords = {word for rule in (*BASE_RULES, *rules) for word in rule.keywords}
    keyword_variants = keywords | {
        word.replace("license", "licence") for word in keywords
    }
    matched_keywords = transform(
        array_intersect(words, split(lit(" ".join(sorted(keyword_variants))), " ")),
        lambda word: replace(word, lit("licence"), lit("license")),
    )
    prefiltered_rules = let(
        matched_keywords,
        lambda doc_keywords: F.filter(
            _build_rule_table(rules),
            lambda rule: forall(
                rule["keywords"], lambda word: array_contains(doc_keywords, word)
            ),
        ),
    )

    def match_rule(rule: Column, text: Column) -> Column:
        def parse_match(match: Column) -> Column:
            start = regexp_extract(match, r"\A (\d+):", 1).cast("long")
            end = regexp_extract(match, r" (\d+):[^ ]+\z", 1).cast("long") + 1
            sort_keys = [start.alias("start"), (-end).alias("before_end")]
            fields = get_struct_fields(rule, "priority", "base", "label", "confidence")
            return struct(*sort_keys, *fields, end.alias("end"))

        return transform(regexp_extract_all(text, rule["pattern"], 0), parse_match)

    def apply_rules(candidate_rules: Column) -> Column:
        # Prefix each word with its index, as in " 0:cc 1:by", so a match includes its own offsets.
        indexed_words = transform(
            words, lambda word, index: concat(lit(" "), index, lit(":"), word)
        )
        return let(
            when(size(candidate_rules) > 0, array_join(indexed_words, "")),
            lambda text: flatten(
                transform(candidate_rules, lambda rule: match_rule(rule, text))
            ),
        )

    return sort_array(let(prefiltered_rules, apply_rules))


def _drop_contained_matches(hits: Column) -> Column:
    """Drop contained matches by keeping only those that end after all preceding matches."""

    def keep_outermost(running_max_end: Column) -> Column:
        return F.filter(
            hits,
            lambda hit, index: (index == 0)
            | (get(running_max_end, index - 1) < hit["end"]),
        )

    return let(prefix_scan(hits["end"], greatest), keep_outermost)


def _resolve_overlaps_by_priority(hits: Column) -> Column:
    """Drop matches that overlap a match from a higher-priority (earlier) rule.

    Outermost matches have distinct starts and ends, so a match of ``n`` words can only overlap the
    ``n`` nearest matches on either side.
    """

    def is_suppressed(hit: Column, index: Column) -> Column:
        def overlaps_higher_priority(offset: Column) -> Column:
            other = get(hits, (index + offset).cast("int"))
            overlaps = (other["start"] < hit["end"]) & (hit["start"] < other["end"])
            return (overlaps & (other["priority"] < hit["priority"])).eqNullSafe(True)

        return exists(
            sequence(hit["start"] - hit["end"], hit["end"] - hit["start"]),
            overlaps_higher_priority,
        )

    return F.filter(hits, lambda hit, index: ~is_suppressed(hit, index))


def _format_labeled_matches(hits: Column) -> Column:
    return transform(
        F.filter(hits, lambda hit: hit["label"].isNotNull()),
        lambda hit: struct(
            *get_struct_fields(hit, "label", "start", "end", "confidence")
        ),
    )

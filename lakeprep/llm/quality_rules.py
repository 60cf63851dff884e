"""Rule-based cleaning in pure Spark SQL: filter lines, then flag documents by how much was removed."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from lakeprep.llm.columns import (
    with_struct_fields,
    elements,
    index_range,
    let,
    make_struct,
    total,
    trimmed,
    split_words,
)

SYMBOLS = "#*$%&|<>"
LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

_REPEAT_WINDOW = 8
_SENTENCE_ENDS = ".!?…:\"'”’»)。！？।؟"
_MENU_SEPARATOR = " [|»›>·•] "


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules.

    A line is *navigation* if it matches one of the ``menu_entries``, or has three or more delimited
    entries averaging at most ``max_entry_words`` words. It is *boilerplate* if it contains one of the
    ``boilerplate_phrases`` and has at most ``max_boilerplate_chars`` characters. It fails *punctuation*
    if it lacks terminal punctuation, or if it has three or more symbols and exclamation marks that
    make up more than ``max_symbol_share`` of it. Only the first rule that a line fails is counted.
    """

    menu_entries: tuple[str, ...] = (
        "back to top",
        "home",
        "log in",
        "menu",
        "next",
        "previous",
        "read more",
        "share",
        "sign in",
        "skip to content",
    )
    max_entry_words: int = 4
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "powered by",
        "privacy policy",
        "released under",
        "subscribe to our",
        "terms of service",
        "terms of use",
        "uses cookies",
    )
    max_boilerplate_chars: int = 200
    max_symbol_share: float = 0.1
    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and ``clean_text``, which omits lines that fail the ``rules``.

    Computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in 8-grams that
    occur more than once). ``base_failed`` flags documents with too few words or too many repeated words.

    ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count the removed lines,
    and ``lost_share`` is the fraction of line characters removed. A document is kept unless
    ``base_failed`` is true or ``lost_share`` exceeds ``max_lost_share``; values exactly at a threshold
    pass. Blank lines are preserved. A null or empty text has zero counts, is copied to ``clean_text``
    and is not kept. Rows are evaluated independently, without a shuffle.
    """
    text = coalesce("text", lit(""))
    stats_df = with_struct_fields(
        documents, _pushdown_barrier(let(split_words(text), _compute_word_stats))
    )
    stats_df = stats_df.withColumns(
        {
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")).cast("bigint"),
            "n_dup_lines": _count_duplicate_lines(text),
        }
    )
    classified_lines = transform(
        split(text, "\n"),
        lambda line: let(
            trimmed(line), lambda stripped: _classify_line(line, stripped, rules)
        ),
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        with_struct_fields(
            stats_df, _pushdown_barrier(let(classified_lines, _summarize_cleaning))
        )
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def _pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown with a generator, so that a filter on ``kept`` does not recompute ``value``."""
    return explode(array(value))


def _compute_word_stats(words: Column) -> Column:
    def map_ngrams(values: Column, func) -> Column:
        starts = index_range(size(values) - (_REPEAT_WINDOW - 1))
        return transform(
            starts, lambda start: func(start, *elements(values, start, _REPEAT_WINDOW))
        )

    def has_repeats(hashes: Column) -> Column:
        distinct_hashes = array_distinct(
            map_ngrams(hashes, lambda _, *ngram: xxhash64(*ngram))
        )
        return size(distinct_hashes) < size(hashes) - (_REPEAT_WINDOW - 1)

    # If all hashes are distinct, no n-gram repeats, so the n-grams are only sorted when a hash repeats.
    ordered = sort_array(
        map_ngrams(
            words,
            lambda start, *ngram: make_struct(text=concat_ws(" ", *ngram), start=start),
        )
    )
    n_repeated = when(
        let(transform(words, lambda word: xxhash64(word)), has_repeats),
        let(ordered, _count_repeated_words),
    )
    return make_struct(
        n_words=size(words).cast("bigint"),
        word_chars=length(array_join(words, "")).cast("bigint"),
        n_repeat_words=n_repeated.otherwise(0),
    )


def _count_repeated_words(ordered: Column) -> Column:
    """Count the words covered by duplicate n-grams, given a sorted array of n-grams."""

    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = get(ordered, index - 1)
        next_ngram = get(ordered, index + 1)
        return (ngram["text"] == prev_ngram["text"]) | (
            ngram["text"] == next_ngram["text"]
        )

    def count_covered_words(starts: Column) -> Column:
        ngram_size = lit(_REPEAT_WINDOW)
        return total(
            transform(
                starts,
                lambda start, index: least(get(starts, index + 1) - start, ngram_size),
            )
        )

    return let(
        sort_array(F.filter(ordered, is_duplicate)["start"]), count_covered_words
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: trimmed(line) != "")
    return let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("bigint")


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _classify_line(line: Column, stripped: Column, rules: QualityRules) -> Column:
    """Return a struct of the line, its trimmed length and its reject reason (null if it passes)."""

    def is_menu(n_separators: Column) -> Column:
        n_entry_words = regexp_count(stripped, lit(" +")) + 1 - n_separators
        return (n_separators >= 2) & (
            n_entry_words <= rules.max_entry_words * (n_separators + 1)
        )

    n_chars = length(stripped)
    max_entry_length = max(map(len, rules.menu_entries), default=0)
    is_menu_entry = substring(stripped, 1, max_entry_length + 4).rlike(
        rf"^{_build_phrase_pattern(rules.menu_entries)}[ .…»]{{0,3}}\z"
    )
    n_symbols = regexp_count(stripped, lit(f"[{SYMBOLS}!]"))
    reject_conditions = {
        "navigation": is_menu_entry
        | let(regexp_count(stripped, lit(_MENU_SEPARATOR)), is_menu),
        "boilerplate": (n_chars <= rules.max_boilerplate_chars)
        & stripped.rlike(_build_phrase_pattern(rules.boilerplate_phrases)),
        "punctuation": ~lit(_SENTENCE_ENDS).contains(substring(stripped, -1, 1))
        | (n_symbols > greatest(rules.max_symbol_share * n_chars, lit(2))),
    }
    reason = when(
        stripped != "",
        coalesce(
            *(when(reject_conditions[name], name) for name in LINE_REJECT_REASONS)
        ),
    )
    return make_struct(text=line, chars=n_chars, fault=reason)


def _summarize_cleaning(lines: Column) -> Column:
    def filter_by_reason(reason: str | None) -> Column:
        return F.filter(lines, lambda line: line["fault"].eqNullSafe(reason))

    total_chars = total(lines["chars"])
    return make_struct(
        **{
            f"n_{reason}_lines": size(filter_by_reason(reason))
            for reason in LINE_REJECT_REASONS
        },
        lost_share=(total_chars - total(filter_by_reason(None)["chars"]))
        / greatest(total_chars, lit(1)),
        clean_text=when(
            col("text").isNotNull(), array_join(filter_by_reason(None)["text"], "\n")
        ),
    )

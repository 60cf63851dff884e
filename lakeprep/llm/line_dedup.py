"""Deduplication of repeated runs of lines using winnowing.

Two texts that share a full window of lines also share its minimum line hash, so only these minima
need to be compared (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeprep.llm.columns import (
    join_document_results,
    document_key,
    elements,
    index_range,
    let,
    make_struct,
    trimmed,
)
from lakeprep.operators.joins import join_salted
from lakeprep.workspace import stage


@dataclass(frozen=True)
class _RunThreshold:
    """Minimum size for a run of lines to qualify for deduplication. Meeting either limit is sufficient."""

    lines: int
    chars: int

    def reached(self, run: Sequence[Column]) -> Column:
        """Return whether ``run`` meets the threshold, or null if it extends outside the text."""
        return reduce(add, (line["chars"] for line in run)) >= (
            0 if len(run) == self.lines else self.chars
        )


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove runs of lines from ``text`` that occur earlier in the corpus, and add ``n_removed_lines``.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters, so common
    headings are kept and copied paragraphs are removed. There are no false negatives. Occurrences
    are ordered by ``doc_id`` (nulls first), then by text hash for documents with the same id, then
    by start position within the text. The first occurrence of a line is never removed.

    Lines are split on line feeds, trimmed, and compared using 128 bits of hash. Blank lines do not
    break a run and are removed if they fall inside a removed run. Null and empty texts are
    unchanged, and a text with all of its lines removed becomes an empty string.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    # Even when single lines qualify, windows must span two lines to cover the blank lines between them.
    threshold = (
        _RunThreshold(min_lines, min_chars)
        if min_lines > 1
        else _RunThreshold(lines=2, chars=1)
    )
    fingerprints = stage(_compute_fingerprints(documents, threshold))
    duplicate_keys = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = join_salted(
        fingerprints, duplicate_keys, ["fingerprint"], ["document", "position"]
    )
    removals = (
        _find_duplicate_runs(stage(_extend_matches(matches, threshold)))
        .select(
            "document", explode(sequence("first_line", "last_line")).alias("line_no")
        )
        .groupBy("document")
        .agg(collect_set("line_no").alias("line_nos"))
    )
    return join_document_results(
        documents,
        stage(removals),
        lambda result: _remove_lines(col("text"), result["line_nos"]),
    )


def _compute_fingerprints(documents: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Return one row per winnowed fingerprint.

    The document key is projected first. Selecting it alongside the generator would rehash the
    full text for every fingerprint.
    """
    keyed = documents.select(document_key().alias("document"), "text")
    return keyed.select(
        "document",
        inline(let(_hash_lines(col("text")), lambda lines: _winnow(lines, threshold))),
    )


def _hash_lines(text: Column) -> Column:
    def to_struct(line: Column, line_no: Column) -> Column:
        return make_struct(
            line_no=line_no,
            hash=xxhash64(line),
            check=xxhash64(lit(1), line),
            chars=length(line),
        )

    return F.filter(
        transform(transform(split(text, "\n"), trimmed), to_struct),
        lambda line: line["chars"] > 0,
    )


def _winnow(lines: Column, threshold: _RunThreshold) -> Column:
    """Select the minimum-hash line of each window, with the context lines needed to extend a match.

    A line's window is the shortest qualifying run starting at that line. The selection depends only
    on the lines in the window, so every copy of a run selects the same fingerprint.
    """
    radius = threshold.lines - 1

    def find_min_position(start: Column) -> Column:
        run = elements(lines, start, threshold.lines)
        candidates = [
            make_struct(hash=line["hash"], position=start + offset)
            for offset, line in enumerate(run)
        ]
        minima = (
            when(threshold.reached(run[:n]), array_min(array(*candidates[:n])))
            for n in range(1, radius + 2)
        )
        return coalesce(*minima)["position"]

    def build_fingerprint(position: Column) -> Column:
        context_lines = (
            line.dropFields("hash")
            for line in elements(lines, position - radius, 2 * radius + 1)
        )
        return make_struct(
            fingerprint=lines[position]["hash"],
            position=position,
            context=array(*context_lines),
        )

    positions = array_distinct(
        array_compact(transform(index_range(size(lines)), find_min_position))
    )
    return transform(positions, build_fingerprint)


def _extend_matches(matches: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Extend each matched line backward and forward to generate all qualifying runs around it.

    All occurrences of a fingerprint are extended at once and later grouped by ``content`` hash,
    which avoids pairwise comparisons for lines shared by millions of texts. A longer duplicate
    is covered by a chain of these runs, each anchored on its own fingerprint.
    """
    center = threshold.lines - 1
    runs = [
        [
            col("context")[index]
            for index in range(center - n_before, center + n_after + 1)
        ]
        for n_before in range(threshold.lines)
        for n_after in range(threshold.lines - n_before)
    ]
    extensions = (
        make_struct(
            counts=threshold.reached(run),
            content=xxhash64(*(line["check"] for line in run)),
            first_line=run[0]["line_no"],
            last_line=run[-1]["line_no"],
        )
        for run in runs
    )
    return (
        matches.select("document", "fingerprint", inline(array(*extensions)))
        .filter("counts")
        .drop("counts")
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    location = struct("document", "first_line")
    duplicate_groups = (
        runs.groupBy("fingerprint", "content")
        .agg(F.min(location).alias("first_place"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    joined = join_salted(
        runs, duplicate_groups, ["fingerprint", "content"], ["document", "first_line"]
    )
    return joined.filter(location > col("first_place"))


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(index_range(size(lines)), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return make_struct(
        text=when(line_nos.isNull(), text).otherwise(
            let(split(text, "\n"), join_remaining_lines)
        ),
        n_removed_lines=coalesce(array_size(line_nos), lit(0)),
    )

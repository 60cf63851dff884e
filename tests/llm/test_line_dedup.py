"""Test winnowing-based line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from lakeprep.llm.line_dedup import remove_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    make_numbered_corpus,
    generate_text,
)


def brute_force_dedup(texts, min_lines, min_chars):
    nonblank_lines = [
        [(n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()]
        for text in texts
    ]
    removed_by_doc = [set() for _ in texts]
    positions = [
        (doc, start)
        for doc, lines in enumerate(nonblank_lines)
        for start in range(len(lines))
    ]
    for (earlier_doc, earlier_start), (doc, start) in combinations(positions, 2):
        run = []
        for (_, earlier_line), (line_no, line) in zip(
            nonblank_lines[earlier_doc][earlier_start:], nonblank_lines[doc][start:]
        ):
            if earlier_line != line:
                break
            run.append((line_no, line))
        if len(run) >= min_lines or sum(len(line) for _, line in run) >= min_chars:
            removed_by_doc[doc].update(range(run[0][0], run[-1][0] + 1))
    return [
        (
            "\n".join(
                line for n, line in enumerate(text.split("\n")) if n not in removed
            ),
            len(removed),
        )
        for text, removed in zip(texts, removed_by_doc)
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 99), (3, 9), (4, 99)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "a ", "b", "\tb\r", "c", "dd", "ééééé", "long line", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(70)]
    actual = collect_sorted(
        remove_repeated_runs(make_numbered_corpus(spark, texts), min_lines, min_chars)
    )
    assert [(row.text, row.n_removed_lines) for row in actual] == brute_force_dedup(
        texts, min_lines, min_chars
    )


def test_handles_edge_case_rows_skew_and_long_text(spark):
    shared_paragraph = generate_text("hot", 51)
    unique_paragraph = generate_text("own", 51)
    long_text = "\n".join(f"line {n}" for n in range(10_000))
    unchanged_rows = [
        *enumerate([*EDGE_CASE_TEXTS, None]),
        (20, unique_paragraph),
        (20, unique_paragraph),
        (None, shared_paragraph),
    ]
    skewed_rows = [(n, f"Title\n{n}\n{shared_paragraph}") for n in range(100, 1100)]
    actual = collect_sorted(
        remove_repeated_runs(
            make_corpus(
                spark,
                [*unchanged_rows, *skewed_rows, (30, f"{long_text}\n{long_text}\nend")],
            )
        )
    )
    expected = [
        *unchanged_rows[:-1],
        (30, f"{long_text}\nend"),
        *((n, f"Title\n{n}") for n, _ in skewed_rows),
        unchanged_rows[-1],
    ]
    assert [(row.doc_id, row.text) for row in actual] == expected

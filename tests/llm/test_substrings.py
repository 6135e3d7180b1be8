"""Test that duplicate paragraphs and passages are kept only in their first document and other text is unchanged."""

from itertools import groupby, product

import pytest

from riskflow.llm import jobs
from riskflow.llm.substrings import remove_duplicate_spans
from tests.llm.corpora import (
    TextGenerator,
    find_connected_components,
    create_docs_df,
    jaccard,
    make_edge_case_docs,
    shingles_of,
    read_parquet_rows,
    split_words,
)
from tests.support import assert_same_rows


def reference_runs_around(span, spans, words, radius):
    """Return (first span, last span, shingles) for each run containing ``span``, using paragraphs within ``radius`` words."""
    nearby_spans = [
        other
        for other in spans
        if other.stop > span.start - radius and other.start < span.stop + radius
    ]
    endpoints = product(
        nearby_spans[: nearby_spans.index(span) + 1],
        nearby_spans[nearby_spans.index(span) :],
    )
    return [
        (first, last, shingles_of(" ".join(words[first.start : last.stop])))
        for first, last in endpoints
    ]


def reference_edited_words(runs, original_runs, min_words):
    """Yield word positions of long runs that are similar to an original and have shared text at both ends."""
    original_shingles = {
        shingle for _, _, shingles in original_runs for shingle in shingles
    }
    match_starts = {
        position
        for first, _, shingles in runs
        for position, shingle in enumerate(shingles, first.start)
        if shingle in original_shingles
    }
    shared_positions = {start + offset for start in match_starts for offset in range(5)}
    for first, last, shingles in runs:
        if (
            last.stop - first.start >= min_words
            and shared_positions & set(first)
            and shared_positions & set(last)
        ):
            if any(
                jaccard(set(shingles), set(other_shingles)) >= 0.8
                for _, _, other_shingles in original_runs
            ):
                yield from range(first.start, last.stop)


def reference_remaining_words(docs, min_words=50):
    """Return each document's words after deduplication, using all-pairs paragraph comparison and a sliding-window index."""
    paragraphs = []
    layouts = {}
    duplicate_positions = {doc_id: set() for doc_id, _ in docs}
    for doc_id, text in sorted(docs):
        start, spans = 0, []
        for line in text.split("\n"):
            if span := range(start, start := start + len(split_words(line))):
                spans.append(span)
                paragraphs.append((doc_id, span, set(shingles_of(line))))
        layouts[doc_id] = spans, split_words(text)

    flagged_paragraphs, first_occurrences = [], {}
    for (doc_id, span, _), first_index in zip(
        paragraphs,
        find_connected_components(paragraphs, lambda a, b: jaccard(a[2], b[2]) >= 0.8),
    ):
        flagged_paragraphs.append((doc_id, paragraphs[first_index][0] < doc_id, span))
        if 5 <= len(span) < min_words:
            runs = reference_runs_around(span, *layouts[doc_id], 2 * min_words)
            first_doc_id, original_runs = first_occurrences.setdefault(
                first_index, (doc_id, runs)
            )
            if first_doc_id < doc_id:
                duplicate_positions[doc_id].update(
                    reference_edited_words(runs, original_runs, min_words)
                )
    for (doc_id, is_duplicate), run in groupby(
        flagged_paragraphs, key=lambda paragraph: paragraph[:2]
    ):
        if (
            is_duplicate
            and len(positions := [position for *_, span in run for position in span])
            >= min_words
        ):
            duplicate_positions[doc_id].update(positions)

    first_doc_by_window, remaining_words = {}, {}
    for doc_id, text in sorted(docs):
        words, removed_positions = split_words(text), set(duplicate_positions[doc_id])
        for start in range(len(words) - min_words + 1):
            window, span = tuple(words[start : start + min_words]), range(
                start, start + min_words
            )
            if first_doc_by_window.get(window, doc_id) < doc_id:
                removed_positions.update(span)
            elif duplicate_positions[doc_id].isdisjoint(span):
                first_doc_by_window[window] = doc_id
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return remaining_words


def test_job_matches_brute_force_and_reports_removed_spans(spark, small_dir):
    docs = dict(read_parquet_rows(small_dir, "documents", "doc_id", "text"))
    rows = jobs.substring_dedup(spark, small_dir).collect()
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == reference_remaining_words(docs.items())
    assert 0 < sum(bool(row.removed) for row in rows) < len(rows) / 2
    for row in rows:
        text = docs[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text.split() == row.text.split() if row.removed else text == row.text
        assert row.removed_chars == len(docs[row.doc_id]) - len(text)


@pytest.mark.usefixtures("any_size")
def test_removes_injected_duplicates_and_handles_edge_case_rows(spark):
    generator = TextGenerator(1)
    paragraph, passage, short_passage, intra_doc_duplicate, new_passage = (
        generator.text(count) for count in (400, 50, 49, 60, 50)
    )
    reformatted_passage = passage.replace(" ", "\n", 30).upper()
    cases = [
        (
            f"title\n{paragraph}\n{generator.text(40)} {passage} a {short_passage} b",
            None,
        ),
        (f"é before\n{generator.edited(paragraph, 4)}\nafter", "é before\nafter"),
        (f"{(prefix := generator.text(90))} {passage} and on", f"{prefix} and on"),
        (f"start {reformatted_passage}\n\nend", "start\n\nend"),
        (f"c {short_passage} d\n{intra_doc_duplicate}\n{intra_doc_duplicate}", None),
        (f"{paragraph} {new_passage}", ""),
        (f"{generator.text(90)} {new_passage}", None),
        *((f"page {n}\n{passage}", f"page {n}") for n in range(40)),
    ]
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    expected = [
        (doc_id, text if remaining_text is None else remaining_text)
        for doc_id, (text, remaining_text) in enumerate(cases)
    ]
    duplicate_text = dict(make_edge_case_docs())[908]
    expected += [
        (doc_id, "" if (doc_id, text) == (None, duplicate_text) else text)
        for doc_id, text in make_edge_case_docs()
    ]

    docs_df = create_docs_df(spark, docs + make_edge_case_docs())
    deduped_df = remove_duplicate_spans(docs_df)
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)
    assert deduped_df.dtypes[:-1] == docs_df.dtypes


@pytest.mark.usefixtures("any_size")
def test_removes_near_duplicate_runs_of_short_paragraphs_but_keeps_isolated_ones(spark):
    # Synthetic passages, with words replaced so that no exact 50-word match remains.
    def replace_words(line, *positions):
        return " ".join(
            "changed" if i in positions else word for i, word in enumerate(line.split())
        )

    generator = TextGenerator(2)
    uniform_lines, varied_lines, short_lines = (
        [generator.text(n) for n in sizes]
        for sizes in ([26] * 3, [25, 48, 2, 21], [18] * 5)
    )
    cases = [
        *(
            (lines, None)
            for lines in ([uniform_lines[1]], uniform_lines, varied_lines, short_lines)
        ),
        (
            [
                "first title",
                *(replace_words(line, 25) for line in uniform_lines),
                "first end",
            ],
            "first title\nfirst end",
        ),
        (
            [
                varied_lines[0],
                replace_words(varied_lines[1], 10, 30),
                *varied_lines[2:],
            ],
            "",
        ),
        (
            [
                "new title",
                *short_lines[:2],
                "",
                replace_words(short_lines[2], 9),
                *short_lines[3:],
                "new end",
            ],
            "new title\nnew end",
        ),
        (
            [
                short_lines[0],
                f"{short_lines[1]} {replace_words(short_lines[2], 8)}",
                " ".join(short_lines[3:]),
            ],
            "",
        ),
        (
            [
                generator.text(30),
                varied_lines[1],
                generator.text(3),
                uniform_lines[0],
                generator.text(30),
            ],
            None,
        ),
        ([generator.text(20), *short_lines[:2], generator.text(20)], None),
    ]
    docs = [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in enumerate(cases)]
    expected = {
        doc_id: text if remaining_text is None else remaining_text
        for (doc_id, text), (_, remaining_text) in zip(docs, cases)
    }
    assert (
        dict(
            remove_duplicate_spans(create_docs_df(spark, docs))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )

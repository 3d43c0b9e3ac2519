"""Test that duplicate lines, paragraphs and substrings are removed, preserving first occurrences and other text."""

from __future__ import annotations

import random

from lodgeline.llm.substring_dedup import RepeatRule, remove_repeated_passages
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    prose,
    with_conflicting_columns,
    generate_words,
)


def deduplicate_and_check_spans(
    spark, texts: list[str], rule: RepeatRule = RepeatRule()
) -> list:
    """Deduplicate the texts, assert that the spans exactly match the removed text, and return the sorted rows."""
    rows = sorted(
        remove_repeated_passages(
            make_documents_df(spark, enumerate(texts)), rule
        ).collect()
    )
    for text, row in zip(texts, rows, strict=True):
        for span in reversed(row.removed_spans):
            text = text[: span.start] + text[span.end :]
        assert text == row.text
    return rows


def test_line_dedup_matches_sequential_reference(spark, as_if_large):
    rng, seen, expected = random.Random(3), set(), []
    pool = [prose(seed, 1 + seed % 9) for seed in range(300)] + [
        "a very common line"
    ] * 150
    variants = [str, str.upper, lambda line: line.replace(" ", " \t")]
    texts = [
        "\n".join(rng.choice(variants)(line) for line in rng.choices(pool, k=6))
        for _ in range(120)
    ]
    for text in texts:
        expected.append([])
        for line in text.split("\n"):
            if (dedup_key := tuple(line.lower().split())) not in seen:
                seen.add(dedup_key)
                expected[-1].append(line)
    rows = deduplicate_and_check_spans(
        spark, texts, RepeatRule(min_words=1, phrase_words=0)
    )
    assert [row.text for row in rows] == ["\n".join(lines) for lines in expected]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    texts = ["one two\nthree four\n\nfive", "🙂 six\n \nOne\ntwo three four\n\none two"]
    first, second = deduplicate_and_check_spans(
        spark, texts, RepeatRule(line_breaks=2, min_words=1, phrase_words=0)
    )
    assert (first.text, second.text) == (texts[0], "🙂 six\n\none two")
    assert second.removed_spans == [(5, 26, 0)]


def test_removes_inline_duplicate_and_preserves_surrounding_words(spark):
    passages = [
        [f"{word}{seed}" for word in generate_words(seed, 51)] for seed in range(20)
    ]
    contexts = [
        (generate_words(seed, seed % 40), generate_words(-seed - 1000, 30))
        for seed in range(100, 160)
    ]
    texts = [
        " ".join(prefix + passages[index % 20] + suffix)
        for index, (prefix, suffix) in enumerate(contexts)
    ]
    rows = deduplicate_and_check_spans(spark, texts)
    assert [row.text for row in rows[:20]] == texts[:20]
    for row, (prefix, suffix) in zip(rows[20:], contexts[20:]):
        assert row.text.split() == prefix + suffix
        assert [span.first_doc_id for span in row.removed_spans] == [row.doc_id % 20]


def test_removes_adjacent_duplicates_from_different_sources(spark, as_if_large):
    first, second = prose(1, 55), prose(2, 60)
    rewrapped = second.upper().replace(" ", "\n", 3)
    sources = [f"Opening {first} closing", f"Preface {second} afterword"]
    rows = deduplicate_and_check_spans(
        spark,
        [
            *sources,
            *[
                f"Before{index} {first}\t{rewrapped} after{index}"
                for index in range(40)
            ],
        ],
    )
    assert [row.text for row in rows] == [
        *sources,
        *[f"Before{index} after{index}" for index in range(40)],
    ]
    assert {
        tuple(span.first_doc_id for span in row.removed_spans) for row in rows[2:]
    } == {(0,)}


def test_resolves_span_boundaries_when_source_id_is_null(spark):
    rows = [
        *[(None, f"Opening {prose(3, 60)} closing")] * 2,
        (1, f"Before {prose(3, 60)} after"),
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert sorted(row.text for row in result) == [
        "Before after",
        rows[0][1],
        rows[0][1],
    ]


def test_removes_short_lines_only_within_long_duplicates(spark):
    passage = "\n".join(prose(seed, 5) for seed in range(6))
    texts = [
        f"{passage}\nAll rights reserved.",
        f"{prose(50, 30)}\nAll rights reserved.",
        f"Heading\n{passage}\nEnding",
    ]
    assert [row.text for row in deduplicate_and_check_spans(spark, texts)] == [
        *texts[:2],
        "Heading\nEnding",
    ]


def test_handles_edge_case_rows(spark):
    line, long_text = prose(1, 30), prose(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, line),
        (4, line),
        (4, "same id"),
        (5, line),
        (6, long_text),
        (7, long_text),
    ]
    rows += [(None, "no id"), (8, "la " * 500)]
    result = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    # A long run of one repeated word is reduced to its first n-gram.
    changed = {5: "", 7: "", 8: " ".join(["la"] * 12)}
    expected = [(doc_id, changed.get(doc_id, text)) for doc_id, text in rows]
    assert sorted((row.doc_id or 0, row.text) for row in result) == sorted(
        (i or 0, text) for i, text in expected
    )
    assert_conflicting_columns_unchanged(result)

"""Remove repeated passages by hashing lines or paragraphs.

These units are normalized for case and whitespace, hashed, and grouped by digest across the whole corpus. The first
occurrence by `doc_id` and position is kept, and later ones are removed.

A passage pasted into the middle of a line changes that line's digest, so short phrases (word n-grams) are also used
as units. They are selected by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), which depends only on content,
so they cover a passage the same way wherever it appears, except for less than one phrase at either end. Those
boundaries are resolved by comparing word by word with the context of the first occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrays import (
    offsets_from_lengths,
    concat_ranges,
    to_lists,
    to_structs,
)
from lodgeline.llm.columns import (
    iter_slices,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from lodgeline.llm.heavy_hitters import with_group_measures
from lodgeline.llm.words import RangeHashes, Words, is_not_space, mix64
from lodgeline.operators.joins import broadcast_if_small, join_lookup
from lodgeline.storage.scratch import materialize

_WORD = re.compile(r"\S+")
_LOCATION_TYPE = "struct<doc_id: bigint, version: bigint, position: int>"
_REMOVAL_RESULT_TYPE = "text string, removed_spans array<struct<start: bigint, end: bigint, first_doc_id: bigint>>"


@dataclass(frozen=True)
class RepeatRule:
    """Settings for detecting repeated passages.

    A unit ends at `line_breaks` consecutive line breaks: 1 for lines and 2 for paragraphs. A run of adjacent repeated
    units is removed if it totals at least `min_words`, which preserves headings, stock phrases and licence notices;
    set it to 1 to remove every repeated unit. `phrase_words` is the phrase length; set it to 0 to match only whole
    lines or paragraphs. With the defaults, any repeated passage of 47 words or more is detected.
    """

    line_breaks: int = 1
    min_words: int = 25
    phrase_words: int = 12


def _line_starts(words: Words, line_breaks: int) -> np.ndarray:
    next_words = np.searchsorted(
        words.starts, np.flatnonzero(words.characters == ord("\n"))
    )
    breaks_before = np.bincount(next_words, minlength=len(words) + 1)[:-1]
    return np.flatnonzero(words.opens_text() | (breaks_before >= line_breaks))


def _phrase_starts(words: Words, hashes: RangeHashes, length: int) -> np.ndarray:
    """Return the start of the minimum-hash phrase in each window of `length` phrases, so coverage has no gaps."""
    if not length or len(words) < 2 * length - 1:
        return np.empty(0, np.int64)
    starts = np.arange(len(words) - length + 1)
    min_offsets = sliding_window_view(
        mix64(hashes.of(starts, starts + length)), length
    ).argmin(axis=1)
    windows = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - 2 * length + 2, 0)
    )
    selected = windows + min_offsets[windows]
    return selected[np.diff(selected, prepend=-1) > 0]


def _hash_units(
    rule: RepeatRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_slices(batch["text"]):
            words = Words(texts, is_not_space)
            hashes = RangeHashes(words.hashes())
            lines = _line_starts(words, rule.line_breaks)
            phrases = _phrase_starts(words, hashes, rule.phrase_words)
            starts = np.concatenate([lines, phrases])
            lengths = np.concatenate(
                [
                    np.diff(lines, append=len(words)),
                    np.full(len(phrases), rule.phrase_words),
                ]
            )
            text_indices = words.text_of_word[starts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + text_indices),
                    "version": batch["version"].take(row_offset + text_indices),
                    "position": (starts - words.bounds[text_indices]).astype(np.int32),
                    "words": lengths.astype(np.int32),
                    "digest": hashes.of(starts, starts + lengths).view(np.int64),
                }
            )
            row_offset += len(texts)


def _document_key() -> list[Column]:
    """Return a document's key columns. The text hash distinguishes documents that share an id."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ]


def _place() -> Column:
    return F.struct("doc_id", "version", "position").alias("place")


def _find_repeated_units(docs: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return all occurrences of each unit, excluding the first and any that overlap it."""
    units = docs.select(
        *_document_key(), text_or_empty("text").alias("text")
    ).mapInArrow(
        partial(_hash_units, rule),
        "doc_id bigint, version bigint, position int, words int, digest bigint",
    )
    first_occurrence = F.min(F.struct("doc_id", "version", "position"))
    occurrences = with_group_measures(
        materialize(units, "units"), ["digest", "words"], first=first_occurrence
    )
    in_first_document = F.struct("first.doc_id", "first.version") == F.struct(
        "doc_id", "version"
    )
    return occurrences.where(
        ~in_first_document
        | (F.col("position") >= F.col("first.position") + F.col("words"))
    )


def _span_edges(docs: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return two rows per repeated span: its left edge (`outward` = -1) and its right edge (`outward` = 1).

    Each row has the span's `start` and `first_doc_id`, the edge's location (`place`), and the corresponding location
    in the first occurrence of its unit (`origin`). A location is a document key and a word offset.
    """

    @F.arrow_udf(
        f"array<struct<start: int, end: int, head: {_LOCATION_TYPE}, tail: {_LOCATION_TYPE}>>"
    )
    def merge_units(unit_lists: pa.Array) -> pa.Array:
        return _merge_adjacent_units(unit_lists, rule.min_words)

    unit = F.struct(
        F.col("position").alias("start"),
        (F.col("position") + F.col("words")).alias("end"),
        "first",
    )
    units_by_doc = (
        _find_repeated_units(docs, rule)
        .groupBy("doc_id", "version")
        .agg(F.collect_set(unit).alias("units"))
    )
    spans = units_by_doc.select(
        "doc_id", "version", F.inline(merge_units(F.sort_array("units")))
    )
    sides = F.stack(F.lit(2), F.lit(-1), "start", "head", F.lit(1), "end", "tail")
    edges = spans.select("*", sides.alias("outward", "position", "origin")).select(
        "start",
        F.col("head.doc_id").alias("first_doc_id"),
        "outward",
        _place(),
        "origin",
    )
    return materialize(edges, "stretch-edges")


def _merge_adjacent_units(unit_lists: pa.ListArray, min_words: int) -> pa.ListArray:
    """Merge adjacent or overlapping units in each sorted list into spans.

    Returns the spans of at least `min_words` words, with the origins of both ends.
    """
    starts, ends, origins = unit_lists.flatten().flatten()
    starts, ends = starts.to_numpy(), ends.to_numpy()
    counts = unit_lists.value_lengths().to_numpy()
    # Offset each document into its own numeric range, so that one running maximum works across all of them.
    doc_offsets = np.repeat(np.arange(len(counts), dtype=np.int64) << 32, counts)
    max_ends = np.maximum.accumulate(doc_offsets + ends)
    is_span_start = doc_offsets + starts > np.append(-1, max_ends[:-1])
    heads = np.flatnonzero(is_span_start)
    tails = np.searchsorted(max_ends, max_ends[np.roll(is_span_start, -1)])
    is_long_enough = ends[tails] - starts[heads] >= min_words
    heads = heads[is_long_enough]
    tails = tails[is_long_enough]

    doc_ids, versions, positions = origins.take(tails).flatten()
    tail = to_structs(
        doc_id=doc_ids,
        version=versions,
        position=positions.to_numpy() + ends[tails] - starts[tails],
    )
    spans = to_structs(
        start=starts[heads], end=ends[tails], head=origins.take(heads), tail=tail
    )
    return to_lists(spans, np.searchsorted(heads, offsets_from_lengths(counts)))


def _edge_contexts(docs: DataFrame, edges: DataFrame, max_words: int) -> DataFrame:
    """Return the context outside each edge's `place` and `origin`.

    The `margin` column holds up to `max_words` lowercased words, nearest first.
    """

    def get_context(words: list[str], position: int, outward: int) -> str:
        context = (
            words[position : position + max_words]
            if outward > 0
            else words[max(position - max_words, 0) : position]
        )
        return " ".join(context[::outward]).lower()

    @F.arrow_udf("array<string>")
    def extract_contexts(texts: pa.Array, side_lists: pa.Array) -> pa.Array:
        word_lists = (text.as_py().split() for text in texts)
        contexts = (
            [get_context(words, **side) for side in sides.as_py()]
            for words, sides in zip(word_lists, side_lists)
        )
        return pa.array(contexts, pa.list_(pa.string()))

    edges_by_doc = (
        edges.select("outward", F.inline(F.array("place", "origin")))
        .groupBy(F.struct("doc_id", "version").alias("identity"))
        .agg(F.collect_set(F.struct("position", "outward")).alias("sides"))
    )
    texts = docs.select(F.struct(*_document_key()).alias("identity"), "text")
    joined = join_lookup(
        texts, materialize(edges_by_doc, "wanted-margins"), ["identity"]
    )
    zipped = F.arrays_zip(
        "sides", extract_contexts(text_or_empty("text"), "sides").alias("margin")
    )
    contexts = (
        joined.select("identity.*", F.inline(zipped))
        .select("*", "sides.*")
        .select(_place(), "outward", "margin")
    )
    return materialize(contexts.distinct(), "margins")


def _extend_edges(edges: DataFrame, contexts: DataFrame) -> DataFrame:
    """Extend each edge outward while its context words match those at its origin."""
    joined = join_lookup(
        edges, contexts.toDF("origin", "outward", "original"), ["origin", "outward"]
    )
    joined = joined.join(broadcast_if_small(contexts), ["place", "outward"])
    matches = F.zip_with(
        F.split("margin", " "),
        F.split("original", " "),
        lambda left, right: left.eqNullSafe(right),
    )
    match_length = F.when(F.col("margin") == "", 0).otherwise(
        F.array_position(F.array_append(matches, False), False) - 1
    )
    position = F.col("place.position") + F.col("outward") * match_length.cast("int")
    return joined.withColumn("place", F.col("place").withField("position", position))


def _find_repeated_spans(docs: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return one row per document with repeats, with its sorted repeated word spans in `stretches`."""
    edges = _span_edges(docs, rule)
    if rule.phrase_words:
        edges = _extend_edges(edges, _edge_contexts(docs, edges, rule.phrase_words - 1))
    span = F.struct(
        F.min("place.position").alias("start"),
        F.max("place.position").alias("end"),
        "first_doc_id",
    )
    spans_by_doc = (
        edges.withColumn("identity", F.struct("place.doc_id", "place.version"))
        .repartition("identity")
        .groupBy("identity", "start", "first_doc_id")
        .agg(span.alias("stretch"))
        .groupBy("identity")
        .agg(F.sort_array(F.collect_list("stretch")).alias("stretches"))
    )
    return materialize(spans_by_doc, "repeated-stretches")


def _merge_overlapping_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(text: str, word_spans: list[dict] | None) -> dict:
    """Remove word spans from a text, keeping the whitespace on whichever side has more line breaks."""
    words = [word.span() for word in _WORD.finditer(text)] if word_spans else []
    removed_spans, parts, cursor = [], [], 0
    for span in _merge_overlapping_spans(word_spans or []):
        start_word, end_word = span["start"], span["end"]
        gap_before = (
            words[start_word - 1][1] if start_word else 0,
            words[start_word][0],
        )
        gap_after = (
            words[end_word - 1][1],
            words[end_word][0] if end_word < len(words) else len(text),
        )
        if start_word == 0 or end_word == len(words):
            start, end = gap_before[0], gap_after[1]
        elif text.count("\n", *gap_before) > text.count("\n", *gap_after):
            start, end = gap_before[1], gap_after[1]
        else:
            start, end = gap_before[0], gap_after[0]
        removed_spans.append((start, end, span["first_doc_id"]))
        parts.append(text[cursor:start])
        cursor = end
    return {"text": "".join([*parts, text[cursor:]]), "removed_spans": removed_spans}


def _remove_spans_batch(texts: pa.Array, stretch_lists: pa.Array) -> pa.Array:
    span_type = pa.struct(
        [(name, pa.int64()) for name in ("start", "end", "first_doc_id")]
    )
    results = (
        _remove_spans(text.as_py(), spans.as_py())
        for text, spans in zip(texts, stretch_lists)
    )
    return pa.array(
        results,
        pa.struct([("text", pa.string()), ("removed_spans", pa.list_(span_type))]),
    )


def remove_repeated_passages(
    docs: DataFrame, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Remove repeated passages from `text` and add a `removed_spans` column, keeping every row.

    Each span has a `start` and exclusive `end` in code points of the original text, and a `first_doc_id` identifying
    the document that retains its first unit. Repeats within a single text are also removed. Texts without repeats,
    including null and empty ones, are unchanged and have no spans. Rows with the same `doc_id` and text are treated
    as one document and get the same result. A null `doc_id` sorts first. Units are considered equal if their lengths
    and 64-bit digests match.
    """
    key_col, spans_col, result_col = (
        unique_column_name(docs, name) for name in ("identity", "stretches", "cut")
    )
    lookup = _find_repeated_spans(docs, rule).toDF(key_col, spans_col)
    joined = join_lookup(
        docs.withColumn(key_col, F.struct(*_document_key())), lookup, [key_col], "left"
    )

    has_repeats = F.col(spans_col).isNotNull()
    affected_text = F.when(has_repeats, text_or_empty("text")).otherwise("")
    cleaned = joined.withColumn(
        result_col,
        F.arrow_udf(_remove_spans_batch, _REMOVAL_RESULT_TYPE).asNondeterministic()(
            affected_text, spans_col
        ),
    )
    text = F.when(has_repeats, F.col(f"{result_col}.text")).otherwise(F.col("text"))
    return with_struct_fields(
        cleaned, F.struct(text.alias("text"), f"{result_col}.removed_spans")
    ).drop(key_col, spans_col, result_col)

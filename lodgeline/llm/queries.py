"""Queries that apply the corpus operators to whole tables, given a Spark session and a data directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `embeddings` (vec_id, embedding) and
`pages` (page_id, url, html). Tokenizer files are loaded from `tokenizer_dir`, which defaults to `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.llm.byte_bpe import ByteBpe, encode_texts
from lodgeline.llm.embedding_dedup import link_embeddings
from lodgeline.llm.exact_dedup import exact_duplicate_groups
from lodgeline.llm.html_text import extract_text
from lodgeline.llm.language_id import identify_language, train_language_model
from lodgeline.llm.near_dedup import near_duplicate_classes
from lodgeline.llm.packing import tokenize_and_chunk, pack_chunks
from lodgeline.llm.substring_dedup import remove_repeated_passages
from lodgeline.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    spans_from_labels,
    train_toxicity_model,
)
from lodgeline.llm.vocabularies import tokenizer_file
from lodgeline.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _load_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return read_table(spark, data_dir, name, declared=False)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in the given holdout fold. Rows with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    ).alias("held_out")


def train_toxicity_with_holdout(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one of five folds."""
    labels = _load_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    return train_toxicity_model(spans_from_labels(_load_table(spark, data_dir), labels))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, toxic spans and holdout flag."""
    scored = score_toxicity(
        _load_table(spark, data_dir).select("doc_id", "text"),
        train_toxicity_with_holdout(spark, data_dir),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(0, 5), "score", predicted, "toxic_spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with one of four folds held out."""
    docs = _load_table(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_language(
        docs.select("doc_id", "text"), train_language_model(docs.where(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    groups = exact_duplicate_groups(_load_table(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a weighted similarity of 0.8 over five-word shingles."""
    return near_duplicate_classes(_load_table(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, along with the removed spans."""
    cleaned = remove_repeated_passages(
        _load_table(spark, data_dir).select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return cleaned.withColumn("removed_chars", removed_chars)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component, at a cosine similarity threshold of 0.95."""
    return link_embeddings(_load_table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's placement and token id checksum."""
    chunks = tokenize_and_chunk(
        _load_table(spark, data_dir), tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    bpe = ByteBpe(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return encode_texts(
        _load_table(spark, data_dir).select("doc_id", "text"), bpe, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text, preserving its layout."""
    return extract_text(_load_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )

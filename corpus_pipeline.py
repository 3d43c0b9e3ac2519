"""Turn raw documents into packed training sequences: filter, deduplicate at three levels, and pack.

Every stage takes the session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.llm.exact_dedup import drop_exact_duplicates
from lodgeline.llm.near_dedup import drop_near_duplicates
from lodgeline.llm.packing import tokenize_and_chunk, pack_chunks
from lodgeline.llm.queries import PACKING_TOKENIZER, train_toxicity_with_holdout
from lodgeline.llm.substring_dedup import remove_repeated_passages
from lodgeline.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from lodgeline.llm.vocabularies import tokenizer_file
from lodgeline.sources.tables import read_table
from lodgeline.storage.scratch import scratch_path, scratch_scope


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest the row (text blanked) in `rest` so operators can't overwrite it."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("rest")
    )


def _unpack_extra_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("rest").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.5. Null and empty texts are kept; without labels, nothing is dropped."""
    scored_df = score_toxicity(
        _pack_extra_columns(docs), train_toxicity_with_holdout(spark, sf_dir)
    )
    return _unpack_extra_columns(scored_df.where(F.col("score") < TOXICITY_THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier passages, drop documents left empty, and recompute `n_chars`.

    Texts that were already null or empty pass through unchanged.
    """
    cleaned = remove_repeated_passages(_pack_extra_columns(docs))
    result = _unpack_extra_columns(
        cleaned.where((F.size("removed_spans") == 0) | (F.col("text") != ""))
    )
    return result.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. A null text yields only the EOS token."""
    packed = pack_chunks(tokenize_and_chunk(docs, tokenizer_file(PACKING_TOKENIZER)))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each output is written as Parquet to `<output_dir>/<stage>`, which must not exist yet, and read back by the next
    stage. Without `output_dir`, outputs go under `spark.checkpoint.dir` and last for the application's lifetime.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents", declared=False)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs

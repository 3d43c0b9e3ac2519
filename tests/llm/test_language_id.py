"""Tests for language identification on held-out documents and two synthetic languages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeline.llm import queries
from lodgeline.llm.language_id import identify_language, train_language_model
from lodgeline.llm.sampling import balanced_sample
from lodgeline.sources.tables import create_small_dataframe
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def northern(seed: int, count: int) -> str:
    return prose(seed, count).translate(str.maketrans("aob", "äöw"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 40), lang)
        for seed in range(150)
        for generate_text, lang in ((prose, "south"), (northern, "north"))
    ]
    edge_case_rows = [
        (None, "south"),
        ("12", "digits"),
        ("unlabelled", None),
        *rows[:5],
    ]
    return train_language_model(
        with_conflicting_columns(
            create_small_dataframe(
                spark, rows + edge_case_rows, "text string, lang string"
            )
        )
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert 200 < len(rows) < 300 and accuracy >= 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)


def test_predicts_from_full_text_and_rejects_unidentifiable_rows(spark, model):
    mostly_northern = f"{prose(500, 5000)} {northern(501, 200_000)}"
    texts = [
        prose(502, 20).upper(),
        mostly_northern,
        None,
        "",
        "12 + 3 🙂",
        "Совсем другой язык",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts))
    ).withColumn("score", F.lit("replaced"))
    rows = sorted(identify_language(docs_df, model).collect())
    assert [row.lang_pred for row in rows[:5]] == [
        "south",
        "north",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in rows[2:5]] == [0, 0, 0] and rows[5].lang_pred in (
        "north",
        "south",
    )
    assert [row.rejected for row in rows] == [False, False, True, True, True, True]
    assert_conflicting_columns_unchanged(rows)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions: int) -> list:
        df = spark.range(20_000, numPartitions=num_partitions).withColumn(
            "rare", F.col("id") < 30
        )
        return balanced_sample(df, "rare", F.xxhash64("id"), 400).collect()

    sample = collect_sample(2)
    assert (
        sample == collect_sample(7)
        and 150 < len(sample) <= 400
        and sum(row.rare for row in sample) == 30
    )

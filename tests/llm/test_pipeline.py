"""End-to-end pipeline tests with injected bad records, empty tables and shuffle loss. The toxic term is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeline.llm import queries
from lodgeline.sources.tables import create_small_dataframe
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table_name, schema in TABLES.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            str(corpus_dir / f"{table_name}.parquet")
        )
    return str(corpus_dir)


def test_each_stage_removes_expected_content_despite_shuffle_loss(
    spark, tmp_path, vanishing_shuffles
):
    clean_docs = {doc_id: prose(doc_id, 120) for doc_id in range(200)}
    toxic_docs = {
        doc_id: f"{prose(doc_id, 50)} zorglub {prose(-doc_id - 1000, 50)} zorglub"
        for doc_id in range(200, 240)
    }
    injected_docs = {
        300: clean_docs[1].upper(),
        301: f"{clean_docs[2]} and more",
        302: f"{prose(302, 300)}\n{clean_docs[3]}",
        303: None,
    }
    rows = [
        *(clean_docs | toxic_docs | injected_docs).items(),
        (4, clean_docs[4]),
        (304, prose(304, 100_000)),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("bigint"), "score": F.lit("own")}
    )
    with_conflicting_columns(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(doc_id, int(doc_id in toxic_docs)) for doc_id in clean_docs | toxic_docs]
    create_small_dataframe(spark, labels, TABLES["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    expected_ids, schema = {doc_id for doc_id, _ in rows}, spark.read.parquet(
        str(tmp_path / "documents.parquet")
    ).schema
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_docs.keys(), {1}, {301}, set()]
    ):
        stage_df, expected_ids = (
            spark.read.parquet(str(tmp_path / "out" / stage_name)),
            expected_ids - dropped_ids,
        )
        stage_rows = stage_df.collect()
        assert {
            row.doc_id for row in stage_rows
        } == expected_ids and stage_df.schema == schema
        assert_conflicting_columns_unchanged(stage_rows)

    texts = dict(rows) | {302: prose(302, 300)}
    expected_rows = [
        (doc_id, texts[doc_id], texts[doc_id] and len(texts[doc_id]), "own")
        for doc_id in sorted(expected_ids)
    ]
    assert sorted(row[:4] for row in stage_rows) == expected_rows
    assert sorted(
        row.doc_id for row in packed_df.where("piece = 0").collect()
    ) == sorted(expected_ids)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.document_languages,
        queries.near_duplicates,
        queries.texts_without_repeats,
        queries.embedding_duplicates,
        queries.packed_pieces,
        queries.byte_bpe_round_trip,
        queries.page_texts,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []

"""Tests that jobs return the same rows when shuffle output is repeatedly lost, as happens on executor loss."""

from __future__ import annotations

import inspect

import pytest

from lodgeline.queries import projects, publishing, streams, updates
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        updates.status_history,
        updates.upsert_daily_updates,
        projects.modification_links,
        publishing.export_dashboard_snapshot,
        streams.stream_dedup_updates,
    ],
)
def test_sliced_salted_and_stateful_jobs_recover_from_shuffle_loss(
    spark, awkward_dir, as_if_large, vanishing_shuffles, query
):
    sql = getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL")
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)

"""Link applications by shared land parcels, so counts can reflect projects rather than individual applications.

A single parcel can appear on a large share of all applications, so these operators avoid self-joins on parcel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.numbers import is_positive
from lodgeline.functions.text import has_text
from lodgeline.operators.components import connected_components
from lodgeline.operators.joins import join_lookup, union_all
from lodgeline.operators.ordered import build_ordered_groups, min_before, previous
from lodgeline.storage.scratch import materialize

NEW_APPLICATION = "Development Application"
MODIFICATION = "Modification Application"


def _non_blank_parcels() -> Column:
    return F.filter("parcels", has_text)


def resubmissions(records: DataFrame, within_days: int = 90) -> DataFrame:
    """Find applications submitted within `within_days` of a prior one with the same proposal key.

    The key is council, application type, cost and first parcel. The application numbers must differ.
    """
    proposal_keys = ["council_name", "application_type", "development_cost", "parcel"]
    submissions = (
        records.withColumn("parcel", F.get("parcels", 0))
        .select(*proposal_keys, "application_number", "submission_date")
        .where(has_text(F.col("parcel")) & is_positive(F.col("development_cost")))
        .dropna()
    )

    def get_earliest_submissions(df: DataFrame) -> DataFrame:
        return df.groupBy(*proposal_keys, "application_number").agg(
            F.min("submission_date").alias("submission_date")
        )

    sort_keys = ["submission_date", "application_number"]
    return (
        build_ordered_groups(
            submissions, proposal_keys, sort_keys, get_earliest_submissions
        )
        .scan(before=previous(F.struct(*sort_keys)))
        .rows()
        .select(
            "application_number",
            F.col("before.application_number").alias("previous_number"),
            "council_name",
            "development_cost",
            F.datediff("submission_date", "before.submission_date").alias("days_apart"),
        )
        .where(F.col("days_apart") <= within_days)
    )


def link_modifications(records: DataFrame) -> DataFrame:
    """Link each modification to the latest prior new application with a shared parcel and a different number.

    A single ordered scan per parcel tracks the best candidate and a runner-up with a different application
    number. The runner-up is used when the best candidate has the same number as the modification.
    """
    app_number = F.col("application_number")
    lodgement_date = F.col("lodgement_date")
    is_new = F.col("is_new")
    lodgements = (
        records.where(F.col("application_type").isin(NEW_APPLICATION, MODIFICATION))
        .dropna(subset=["application_number", "lodgement_date"])
        .select(
            app_number,
            lodgement_date,
            (F.col("application_type") == NEW_APPLICATION).alias("is_new"),
            F.explode_outer("parcels").alias("parcel"),
        )
        .where(has_text(F.col("parcel")) | ~is_new)
    )
    # The minimum struct is the best match: latest date, then lowest application number. Rows sort from worst to
    # best. Modifications sort before same-day new applications because a match must be strictly earlier.
    candidate = F.when(
        is_new,
        F.struct(
            (-F.unix_date(lodgement_date)).alias("negated_day"),
            app_number.alias("number"),
        ),
    )
    non_self_match = F.when(F.col("best.number") != app_number, F.col("best"))
    matched = (
        build_ordered_groups(
            lodgements,
            ["parcel"],
            [lodgement_date, is_new, app_number.desc()],
            DataFrame.distinct,
        )
        .scan(best=min_before(candidate))
        .scan(runner_up=min_before(F.when(is_new, non_self_match)))
        .rows()
    )
    return (
        matched.where(~is_new)
        .groupBy(app_number, lodgement_date)
        .agg(F.min(F.coalesce(non_self_match, "runner_up")).alias("original"))
        .select(
            app_number,
            lodgement_date,
            F.col("original.number").alias("original_number"),
            (F.unix_date(lodgement_date) + F.col("original.negated_day")).alias(
                "days_after"
            ),
        )
    )


def cluster_sites(records: DataFrame) -> DataFrame:
    """Assign each application to a site: a connected component of applications linked by shared parcels.

    Parcels are the vertices, and each application is anchored to its minimum parcel. Only multi-parcel
    applications create edges, so the graph is much smaller than the table and a hot parcel is a single vertex.
    """
    app_number = F.col("application_number")
    app_parcels = (
        records.where(app_number.isNotNull())
        .select(app_number, _non_blank_parcels().alias("parcels"))
        .withColumn("first_parcel", F.array_min("parcels"))
    )
    anchors_differ = F.min("first_parcel") != F.max("first_parcel")
    anchors = app_parcels.groupBy(app_number).agg(
        F.min("first_parcel").alias("vertex"), anchors_differ.alias("split")
    )
    anchors = materialize(anchors, "anchors")

    intra_record_edges = app_parcels.select("first_parcel", F.explode_outer("parcels"))
    multi_anchor_apps = materialize(anchors.where("split"), "split-numbers")
    cross_record_edges = join_lookup(
        app_parcels, multi_anchor_apps, ["application_number"]
    ).select("first_parcel", "vertex")
    parcel_components = connected_components(
        intra_record_edges.union(cross_record_edges)
    )

    anchored = join_lookup(
        anchors.where(F.col("vertex").isNotNull()),
        parcel_components,
        ["vertex"],
        "left",
    )
    members = materialize(
        anchored.select(
            app_number, F.coalesce("component", "vertex").alias("component")
        ),
        "members",
    )
    sites = (
        union_all([members, parcel_components])
        .groupBy("component")
        .agg(
            F.min(app_number).alias("site_id"),
            F.count(app_number).alias("site_applications"),
            F.greatest(F.count("vertex"), F.lit(1)).alias("site_parcels"),
        )
    )
    apps_with_parcels = join_lookup(members, materialize(sites, "sites"), ["component"])
    apps_without_parcels = anchors.where(F.col("vertex").isNull()).select(
        app_number, app_number, F.lit(1), F.lit(0)
    )
    return apps_with_parcels.drop("component").union(apps_without_parcels)

"""Test queries that cannot be expressed in SQL against brute-force Python reference implementations."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest

from lodgeline.operators.components import connected_components
from lodgeline.queries import audits, costs, marts, projects, volumes
from lodgeline.sources.tables import create_small_dataframe
from tests import by_hand
from tests.building import record, write_tables
from tests.comparing import assert_same_rows


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def compute_reference_sites(data_dir: str) -> list[tuple]:
    records = [
        row for row in by_hand.read_raw_records(data_dir) if row.number is not None
    ]
    parcels_by_application = group_by_key(
        (row.number, parcel) for row in records for parcel in row.parcels
    )
    applications_by_parcel = group_by_key(
        (parcel, row.number) for row in records for parcel in row.parcels
    )
    unvisited = {row.number for row in records}
    rows = []
    while unvisited:
        site, parcels = [unvisited.pop()], set()
        for number in site:
            for parcel in set(parcels_by_application[number]) - parcels:
                parcels.add(parcel)
                site += unvisited.intersection(applications_by_parcel[parcel])
                unvisited -= set(applications_by_parcel[parcel])
        rows += [(number, min(site), len(site), len(parcels)) for number in site]
    return rows


def test_site_clusters(spark, data_dir):
    assert_same_rows(
        projects.site_clusters(spark, data_dir), compute_reference_sites(data_dir)
    )


def test_connected_components_ignores_self_loops_and_null_endpoints(spark):
    assert (
        connected_components(
            create_small_dataframe(spark, [(1, 1), (2, None)], "a bigint, b bigint")
        ).collect()
        == []
    )


def test_connected_components_handles_long_chains(spark):
    vertices = [f"v{index}" for index in range(3000)]
    random.Random(5).shuffle(vertices)
    chains = [vertices[:2500], vertices[2500:]]
    edges_df = create_small_dataframe(
        spark,
        [edge for chain in chains for edge in itertools.pairwise(chain)],
        "a string, b string",
    )
    labels = connected_components(edges_df).collect()
    components = group_by_key((row.component, row.vertex) for row in labels)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, chains))


def test_frequent_type_bundles(spark, data_dir):
    types_by_application = group_by_key(
        (row.number, item)
        for row in by_hand.read_raw_records(data_dir)
        for item in row.types
        if item is not None
    )
    baskets = [
        set(items)
        for number, items in types_by_application.items()
        if number is not None
    ]
    baskets_by_item = group_by_key(
        (item, index) for index, basket in enumerate(baskets) for item in basket
    )

    expected = []
    itemsets = [((), set(range(len(baskets))))]
    for itemset, basket_ids in itemsets:
        for item in baskets_by_item:
            common_ids = basket_ids.intersection(baskets_by_item[item])
            if (
                (not itemset or item > itemset[-1])
                and len(common_ids) >= 2
                and len(common_ids) * 1000 >= len(baskets)
            ):
                itemsets.append(((*itemset, item), common_ids))
        if len(itemset) > 1:
            support = len(basket_ids) / len(baskets)
            lift = support / math.prod(
                len(baskets_by_item[item]) / len(baskets) for item in itemset
            )
            expected.append((list(itemset), len(basket_ids), support, lift))
    assert expected
    assert_same_rows(projects.frequent_type_bundles(spark, data_dir), expected)


def compute_reference_clipped_rows(data_dir: str) -> list[tuple]:
    valid_cost_records = [
        row
        for row in by_hand.read_raw_records(data_dir)
        if by_hand.is_valid_cost(row.cost)
    ]
    rows = []
    for dev_type, amounts in group_by_key(
        (next(iter(row.types), None), row.cost) for row in valid_cost_records
    ).items():
        inliers = amounts
        for clip_rounds in itertools.count():
            log_costs = [math.log(cost) for cost in inliers]
            mean, max_deviation = (
                statistics.fmean(log_costs),
                3 * statistics.pstdev(log_costs) + 0.000001,
            )
            remaining = [
                cost for cost in inliers if abs(math.log(cost) - mean) <= max_deviation
            ]
            if len(remaining) == len(inliers):
                break
            inliers = remaining
        rows.append(
            (
                dev_type,
                len(inliers),
                len(amounts) - len(inliers),
                clip_rounds,
                statistics.fmean(inliers),
            )
        )
    return rows


def test_cost_clipped_means(spark, data_dir):
    assert_same_rows(
        costs.cost_clipped_means(spark, data_dir),
        compute_reference_clipped_rows(data_dir),
    )


def test_sigma_clipping_iterates_until_convergence(spark, tmp_path):
    amounts = [1000.0] * 60 + [1000 * math.exp(0.0001 * 3**step) for step in range(14)]
    data_dir = write_tables(
        tmp_path, raw_applications=[record(cost=cost) for cost in amounts]
    )
    expected = compute_reference_clipped_rows(data_dir)
    assert expected[0][3] > 10
    assert_same_rows(costs.cost_clipped_means(spark, data_dir), expected)


def test_volume_coverage_adjusted(spark, data_dir):
    councils = by_hand.read_allowed_labels(data_dir, "council")
    lodgements = [
        (row.council, row.lodged.replace(day=1))
        for row in by_hand.read_raw_records(data_dir)
        if row.council in councils
        and row.lodged
        and date(2018, 12, 1) <= row.lodged <= date(2025, 12, 31)
    ]
    months_by_council = group_by_key(lodgements)
    observed = Counter(month for _, month in lodgements)
    coverage = {
        month: [
            council
            for council in months_by_council
            if min(months_by_council[council]) <= month
        ]
        for month in observed
    }
    month_factors = dict.fromkeys(observed, 1.0)
    for _ in range(20):
        council_levels = {
            council: len(months)
            / sum(
                month_factors[month] for month in observed if council in coverage[month]
            )
            for council, months in months_by_council.items()
        }
        month_factors = {
            month: observed[month]
            / sum(council_levels[council] for council in coverage[month])
            for month in observed
        }
    total_level = sum(council_levels.values())
    expected = [
        (
            month,
            observed[month],
            len(coverage[month]),
            month_factors[month] * total_level,
        )
        for month in observed
    ]
    assert_same_rows(volumes.volume_coverage_adjusted(spark, data_dir), expected)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for index, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[index] + (source_char != target_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_audit_label_suggestions(spark, data_dir):
    records = by_hand.read_raw_records(data_dir)
    synonyms = by_hand.table(data_dir, "label_synonyms")
    expected = []
    for field in (
        "council",
        "status",
        "application_type",
        "category",
        "development_type",
    ):
        labels = by_hand.read_allowed_labels(data_dir, field)
        known = [
            None,
            *labels,
            *[row["variant_text"] for row in synonyms if row["field_name"] == field],
        ]
        observed = itertools.chain(
            *[
                row.types if field == "development_type" else [vars(row)[field]]
                for row in records
            ]
        )
        for key, count in Counter(map(by_hand.key_of, observed)).items():
            if key not in map(by_hand.key_of, known):
                distance, label = min(
                    (edit_distance(key, by_hand.key_of(label)), label)
                    for label in labels
                )
                expected.append(
                    (
                        field,
                        key,
                        count,
                        *((label, distance) if distance <= 2 else (None, None)),
                    )
                )
    assert_same_rows(audits.audit_label_suggestions(spark, data_dir), expected)


def test_approx_distinct_applications(spark, data_dir):
    applications_by_group = group_by_key(
        (group, row.number)
        for row in by_hand.read_raw_records(data_dir)
        for dev_type in row.types
        if row.number is not None
        for group in (
            ("council,development_type", row.council, dev_type),
            ("council", row.council, None),
            ("development_type", None, dev_type),
            ("all", None, None),
        )
    )
    estimates = marts.approx_distinct_applications(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in estimates], applications_by_group)
    for row in estimates:
        assert row.application_estimate == pytest.approx(
            len(set(applications_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_approx_cost_percentiles(spark, data_dir):
    finite_cost_records = [
        row
        for row in by_hand.read_raw_records(data_dir)
        if row.cost is not None and math.isfinite(row.cost)
    ]
    groups = group_by_key(
        ((row.council, row.application_type), row.cost) for row in finite_cost_records
    )
    result = costs.approx_cost_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [(*group, len(amounts)) for group, amounts in groups.items()],
    )
    for row in result:
        amounts = groups[row[:2]]
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), row[3:]):
            assert estimate in amounts
            assert sum(cost < estimate for cost in amounts) <= (quantile + 0.01) * len(
                amounts
            )
            assert sum(cost <= estimate for cost in amounts) >= (quantile - 0.01) * len(
                amounts
            )

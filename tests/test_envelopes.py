"""Test page validation and record extraction. The malformed response bodies are synthetic."""

from __future__ import annotations

import json

from lodgeline.plans.ingest import load_with_inferred_schema
from lodgeline.queries.ingestion import load_records_inferred
from lodgeline.sources.envelopes import validate_pages, raw_records
from lodgeline.sources.tables import read_table
from tests.building import make_input_df, page
from tests.comparing import assert_same_rows

PAGE_STATUS_CASES = [
    (None, '{"Application": []}', "no_answer"),
    (400, '{"Application": []}', "http_error"),
    (399, ' {"Application" :\n[ ] }\n', "ok"),
    (200, '{"Application": 1, "Application": [null]}', "ok"),
    (200, None, "not_json"),
    (200, "", "not_json"),
    (200, '{"Application": [{"a": "cut', "not_json"),
    (200, '{"Application": []}{"Application": []}', "not_json"),
    (200, '{"Application": []}, "more"', "not_json"),
    (200, '{"Application": []}]', "not_json"),
    (200, '{"Application": [1,]}', "not_json"),
    (200, '{"Application": [NaN]}', "not_json"),
    (200, "{'Application': []}", "not_json"),
    (200, "null", "not_object"),
    (200, '[{"Application": []}]', "not_object"),
    (200, '{"application": []}', "no_list"),
    (200, '{"Application": "[]"}', "no_list"),
]


def test_validate_pages_classifies_responses(spark):
    pages = [
        page(1, page_number, body, status)
        for page_number, (status, body, _) in enumerate(PAGE_STATUS_CASES)
    ]
    validated_df = validate_pages(make_input_df(spark, "feed_pages", pages))
    assert_same_rows(
        validated_df.select("http_status", "body", "verdict"), PAGE_STATUS_CASES
    )


def test_totals_must_be_json_integers(spark):
    pages = [
        page(1, page_number, [], TotalPages=total)
        for page_number, total in enumerate([2, -2, 2.0, "2", True, None, 2**70])
    ]
    validated_df = validate_pages(make_input_df(spark, "feed_pages", pages)).orderBy(
        "page_number"
    )
    assert [
        row.total_pages for row in validated_df.select("total_pages").collect()
    ] == [2, -2, *[None] * 5]


def test_malformed_field_does_not_affect_other_fields(spark):
    malformed_record = {
        "PlanningPortalApplicationNumber": 7,
        "ApplicationStatus": 'Café "open"',
        "applicationtype": "wrong case",
        "CostOfDevelopment": "12",
        "NumberOfStoreys": 2,
        "NumberOfNewDwellings": True,
        "Location": [{"X": "1.5", "Y": 2.5, "LotPlan": {"Lot": 1}}, "somewhere"],
    }
    first, second = (
        raw_records(
            make_input_df(spark, "feed_pages", [page(1, 1, [malformed_record, "text"])])
        )
        .orderBy("position")
        .collect()
    )
    non_null_fields = {
        name: value for name, value in first.asDict(True).items() if value is not None
    }
    assert non_null_fields.pop("fetched_at")
    assert non_null_fields == {
        "run_id": 1,
        "page_number": 1,
        "position": 1,
        "applicationstatus": 'Café "open"',
        "numberofstoreys": 2.0,
        "location": [{"fulladdress": None, "x": None, "y": 2.5, "lotplan": None}, None],
    }
    assert second.position == 2 and set(second[4:]) == {None}


def test_schema_inference_uses_most_common_type(spark, warehouse):
    records = [
        {
            "Owner": {"Name": "a"},
            "Size": 1,
            "size": "small",
            "Tags": [[True]],
            "odd`key.1": "x",
            "": 5,
            "Nothing": {},
        },
        {"Owner": {"Name": "b"}, "Size": 2.5, "Position": "corner"},
        {"Owner": "unknown", "Size": "big"},
        None,
    ]
    loaded_df = load_with_inferred_schema(
        warehouse, make_input_df(spark, "feed_pages", [page(1, 1, records)])
    )
    assert loaded_df.dtypes[4:] == [
        ("misfits", "string"),
        ("_", "bigint"),
        ("owner", "struct<name:string>"),
        ("position_", "string"),
        ("size", "double"),
        ("tags", "array<array<boolean>>"),
        ("odd_key_1", "string"),
        ("size_", "string"),
    ]
    assert [row[3:] for row in loaded_df.orderBy("position").collect()] == [
        (1, '{"Nothing":{}}', 5, ("a",), None, 1.0, [[True]], "x", "small"),
        (2, None, None, ("b",), "corner", 2.5, None, None, None),
        (3, '{"Owner":"unknown","Size":"big"}', *[None] * 7),
        (4, *[None] * 8),
    ]


def test_schema_inference_is_lossless(spark, warehouse):
    large_int = 9007199254740993
    records = [
        {"Lot": 1, "Id": large_int, "Area": 0.1, "Sites": [{"X": 1}]},
        {"Lot": 2, "Area": large_int, "Sites": [{"X": 2}, {"X": "east"}]},
        {"Lot": "12A", "Area": None},
        "no object",
    ]
    loaded_df = load_with_inferred_schema(
        warehouse, make_input_df(spark, "feed_pages", [page(1, 1, records)])
    )
    rows = loaded_df.orderBy("position").collect()
    assert [row.lot for row in rows] == [1, 2, None, None] and rows[0].id == large_int
    assert [row.misfits and json.loads(row.misfits) for row in rows] == [
        None,
        {"Area": large_int, "Sites": records[1]["Sites"]},
        {"Lot": "12A"},
        "no object",
    ]


def test_inferred_table_includes_declared_and_new_columns(spark, sample_dir):
    inferred_df = load_records_inferred(spark, sample_dir)
    declared_df = raw_records(read_table(spark, sample_dir, "feed_pages"))
    columns = [*declared_df.drop("location").columns, "location.x", "location.lotplan"]
    assert_same_rows(inferred_df.select(*columns), declared_df.select(*columns))
    assert set(inferred_df.columns) > set(declared_df.columns)


def test_loads_wide_record_without_data_loss(spark, warehouse):
    record = {f"key{index}": index for index in range(2001)}
    pages_df = make_input_df(
        spark, "feed_pages", [page(1, 1, [record, {"usual": 1}, {"usual": 2}])]
    )
    row = (
        load_with_inferred_schema(warehouse, pages_df)
        .where("position = 1")
        .first()
        .asDict()
    )
    assert "usual" in row
    assert {key: row[key] for key in row if key.startswith("key")} | json.loads(
        row["misfits"]
    ) == record

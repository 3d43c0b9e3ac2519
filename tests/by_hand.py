"""Pure Python reference implementations of the parsing rules, for verifying results record by record."""

from __future__ import annotations

import math
import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq


def _parse_or_none(text: str | None, pattern: str, parser):
    try:
        return parser(text) if text and re.fullmatch(pattern, text, re.ASCII) else None
    except ValueError:
        return None


def parse_date(text: str | None) -> date | None:
    return _parse_or_none(text, r"\d{4}-\d\d-\d\d", date.fromisoformat)


def parse_timestamp(text: str | None) -> datetime | None:
    return _parse_or_none(
        text,
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?",
        datetime.fromisoformat,
    )


def key_of(label: str | None) -> str | None:
    return " ".join((label or "").split()).lower() or None


def is_valid_cost(cost: float | None) -> bool:
    return cost is not None and 0 < cost < math.inf


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_allowed_labels(data_dir: str, field: str) -> set[str]:
    return {
        row["label"]
        for row in table(data_dir, "allowed_labels")
        if row["field_name"] == field
    }


def read_raw_records(data_dir: str) -> list[SimpleNamespace]:
    """Read `raw_applications` as records with short field names."""
    return [
        SimpleNamespace(
            number=row["planningportalapplicationnumber"],
            council=(row["council"] or {}).get("councilname"),
            status=row["applicationstatus"],
            application_type=row["applicationtype"],
            category=row["developmentcategory"],
            cost=row["costofdevelopment"],
            lodged=parse_date(row["lodgementdate"]),
            decided=parse_date(row["determinationdate"]),
            types=[
                (element or {}).get("developmenttype")
                for element in row["developmenttype"] or []
            ],
            parcels={
                site["lotplan"]
                for site in row["location"] or []
                if site and key_of(site["lotplan"])
            },
        )
        for row in table(data_dir, "raw_applications")
    ]

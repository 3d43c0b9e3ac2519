"""Random tables sampled from small pools of edge-case values, so that ties, duplicates and nulls are frequent.

All data is synthetic, including the corrupted text and the error pages.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.building import make_feed_record, lowercase_keys

ALLOWED_LABELS = {
    "council": [
        "Alder",
        "Birch, East",
        'The "Old" Cedar',
        "Ébrel-on-Vâne",
        "Never Seen",
        "\U0001d49c Shire",
    ],
    "status": ["Determined", "Under Assessment", "Withdrawn", "Cancelled", "Deferred"],
    "application_type": [
        "Development Application",
        "Modification Application",
        "Review of determination",
    ],
    "category": ["Residential", "RESIDENTIAL", "Commercial", "Rural"],
    "development_type": ["Dwelling", "Pool", "Shed", "Café", "Sign", "X"],
}
SYNONYMS = [
    ("status", "Decided", "Determined"),
    ("status", " decided", "Determined"),
    ("status", " decided", "Determined"),
    ("status", " ", "Deferred"),
    ("category", "RURAL", "Commercial"),
    ("council", "Old Cedar", 'The "Old" Cedar'),
    ("development_type", "Outbuilding", "Shed"),
    ("development_type", "outbuilding", "Pool"),
]
MISSPELT_LABELS = {
    "council": [
        "alder\n",
        "Aldr",
        "old  cedar",
        "ÉBREL-ON-VÂNE",
        "Ebrel-on-Vane",
        "Ａ Shire",
        "a\\b\r\nc",
        "#1",
    ],
    "status": [
        "DETERMINED",
        "Decided",
        "Under\u00a0Assessment\u2003",
        "Withdrawn ",
        "Dtermned",
        "Migrated",
    ],
    "application_type": ["development application", "DA"],
    "category": ["residential", "rural\t", "Farm"],
    "development_type": [
        "POOL",
        "Outbuilding",
        "Shd",
        "Sin",
        "Cafe",
        "xyzDwelling",
        "welling!",
    ],
}
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "TBA",
        "2024",
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
    ),
    *(
        "29/02/2024",
        "31/04/2024",
        "20240229",
        "20241301",
        "2024-01-05T00:00:00",
        "1900-01-01",
        "2205-06-14",
    ),
    *("0001-01-01", "1582-10-10", "9999-12-31"),
]
BOUNDARY_DATES = [
    "2018-11-30",
    "2018-12-01",
    "2021-06-30",
    "2021-07-01",
    "2024-12-31",
    "2025-12-31",
    "2026-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "unknown",
        "2025-02-30T09:15:00",
        "2025-01-01 10:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01",
    ),
    *(
        "2025-01-01T10:00:00Z",
        "2025-01-01T10:00:00.",
        "2025-01-01T10:00:00.1234567",
        "2025-01-01T10:00:60",
    ),
    *(
        "0000-01-01T00:00:00",
        "0001-01-01T00:00:00",
        "1582-10-10T12:00:00",
        "9999-12-31T23:59:59.999999",
    ),
]
# Includes two representations of the same instant, and times that daylight saving skips or repeats in Sydney.
TIED_TIMESTAMPS = [
    *(
        "2025-01-01T00:00:00",
        "2024-12-31T23:59:59.999999",
        "2025-12-31T00:00:00",
        "2025-12-25T00:00:00",
    ),
    *(
        "2025-12-30T02:00:00.5",
        "2025-12-30T02:00:00.500",
        "2025-10-05T02:30:00",
        "2025-04-06T02:30:00",
    ),
]
EDGE_CASE_AMOUNTS = [None, None, 0.0, -0.0, -250.0, 1.0, 1.5, 0.125, -0.375, 4e10]
NON_FINITE = [math.nan, math.inf, -math.inf]
INVALID_RESPONSE_BODIES = [
    *(
        None,
        "",
        " ",
        "<html>Service unavailable</html>",
        '{"Application": [',
        '"closed"',
        "null",
        "7",
        "{}",
    ),
    *(
        '[{"Application": []}]',
        '{"application": []}',
        '{"Application": null}',
        '{"Application": {}}',
    ),
    *(
        '{"Application": "[]"}',
        '{"Application": []} x',
        '{"Application": []}]',
        '{"Application": []},{}',
    ),
]
TYPE_MISMATCH_RECORDS = [
    {"PlanningPortalApplicationNumber": 12},
    {"Council": "Unassigned"},
    {"Council": {"CouncilName": ["Alder"]}},
    {"ApplicationStatus": True},
    {"CostOfDevelopment": "12"},
    {"CostOfDevelopment": False},
    {"NumberOfStoreys": {"Above": 2}},
    {"DevelopmentType": "Dwelling"},
    {"DevelopmentType": ["Pool", {"DevelopmentType": 3}, {}]},
    {"applicationstatus": "Shadow", "odd key.name": 1},
    {
        "Extra": {
            "Deep": [[{"Deeper": {"Deepest": [1, "two", None, {"End": []}]}}]],
            "Empty": {},
        }
    },
]


class _RandomDataGenerator(random.Random):
    def label(self, field: str) -> str | None:
        dirty_labels = [*MISSPELT_LABELS[field], None, None, "", "\u00a0 "]
        valid_labels = [
            label
            for label in ALLOWED_LABELS[field]
            if label not in ("Never Seen", "Deferred")
        ]
        return self.choice(
            dirty_labels
            if self.random() < 0.25
            else [*valid_labels, valid_labels[0], valid_labels[0]]
        )

    def day(self, base_date: date, max_offset_days: int) -> str | None:
        if self.random() < 0.25:
            return self.choice(
                [*EDGE_CASE_DATES, *BOUNDARY_DATES, *BOUNDARY_DATES, None, None]
            )
        return (
            base_date + timedelta(days=self.randint(-3, max_offset_days))
        ).isoformat()

    def time(self) -> str | None:
        if self.random() < 0.5:
            return self.choice([*EDGE_CASE_TIMESTAMPS, *TIED_TIMESTAMPS * 4])
        return (
            datetime(2025, 12, 20) + timedelta(hours=self.randint(0, 1200))
        ).isoformat()

    def number(self) -> str | None:
        return self.choice(
            ["HOT"] * 8
            + [None, self.choice(["", " A-1"])]
            + [f"A-{self.randint(1, 400)}"] * 14
        )

    def parcel(self) -> str | None:
        return self.choice(
            ["BUSY"] * 3
            + [self.choice([None, "", "\t"])]
            + [f"{self.randint(1, 900)}/P"] * 8
        )

    def record(self, edge_case_amounts: list) -> dict:
        base_date = date(2021, 1, 1) + timedelta(
            days=self.choice([150, 900, self.randint(0, 1800)])
        )
        typical_cost = self.choice(
            [5000.0, 5000.0, float(int(self.lognormvariate(10, 1)))]
        )
        fields = make_feed_record(
            self.number(),
            *(self.label(field) for field in ("council", "status", "application_type")),
            cost=(
                self.choice(edge_case_amounts) if self.random() < 0.15 else typical_cost
            ),
            updated=self.time(),
            types=[
                self.label("development_type")
                for _ in range(self.choice([0, 1, 1, 1, 2, 3]))
            ],
            parcels=[self.parcel() for _ in range(self.choice([0, 1, 1, 1, 2]))],
            NumberOfNewDwellings=self.choice(
                [*edge_case_amounts, *[1.0, 2.0] * 9, 2.0**63]
            ),
            NumberOfStoreys=self.choice([*edge_case_amounts, *[1.0, 3.0] * 9]),
            DevelopmentCategory=self.label("category"),
            SubmissionDate=self.day(base_date, 100),
            LodgementDate=self.day(base_date, 10),
            DeterminationDate=self.day(base_date, 90),
            SubdivisionFlag=self.choice(["Y", "N", "n", "\u00a0y ", "Yes", "", None]),
            VariationFlag=self.choice(["Y", "N", "?", None]),
        )
        if self.random() < 0.1:
            fields[self.choice(["Council", "DevelopmentType", "Location"])] = None
        elif self.random() < 0.05:
            fields[self.choice(["DevelopmentType", "Location"])].insert(0, None)
        return fields

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = [
            *rows,
            *self.choices(rows, k=len(rows) // 10),
            *[rows[0]] * (len(rows) // 10),
        ]
        self.shuffle(rows)
        return rows

    def element(self, is_clean: bool, suffix: str):
        if is_clean:
            types = self.sample(ALLOWED_LABELS["development_type"], self.randint(0, 2))
            return make_feed_record(
                f"C-{suffix}",
                self.choice(["Alder", ""]),
                cost=self.choice([None, 2, 2.5]),
                types=types,
            )
        if self.random() < 0.1:
            return self.choice([None, 3, "text", [], {}])
        return {
            **self.record(EDGE_CASE_AMOUNTS),
            **(self.choice(TYPE_MISMATCH_RECORDS) if self.random() < 0.3 else {}),
        }

    def pages(self, run: dict) -> list[dict]:
        is_clean = self.random() < 0.25
        n_pages = self.choice([0, 1, 2, 3, 3, 5])
        pages = []
        for page_number in range(1, n_pages + 1):
            envelope = {
                "TotalPages": self.choice(
                    [
                        n_pages,
                        n_pages,
                        n_pages,
                        n_pages - 1,
                        None,
                        float(n_pages),
                        str(n_pages),
                        0,
                    ]
                ),
                "TotalCount": self.choice([7, 9, 7.0, None, True]),
                "Application": [
                    self.element(is_clean, f"{page_number}-{i}")
                    for i in range(self.choice([0, 2, 5]))
                ],
            }
            body = json.dumps(
                envelope,
                indent=self.choice([None, 1]),
                ensure_ascii=self.random() < 0.5,
            )
            pages.append(
                {
                    "run_id": run["run_id"],
                    "page_number": page_number,
                    "fetched_at": run["started_at"]
                    + timedelta(seconds=page_number // 2),
                    "http_status": self.choice([200] * 30 + [399, 400, None]),
                    "body": (
                        self.choice(INVALID_RESPONSE_BODIES)
                        if self.random() < 0.12
                        else body
                    ),
                }
            )
        return [page for page in pages if self.random() > 0.04]

    def saved_filter(self, filter_id: int) -> dict:
        conditions = {
            "councils": [self.label("council") for _ in range(self.randint(0, 3))],
            "application_types": [self.label("application_type")] * 2,
            "categories": [self.label("category"), None],
            "statuses": self.choice([[], [None], ["Determined", ""]]),
            "application_numbers": [self.number() for _ in range(20)],
            "cost_from": self.choice([0.0, 5000.0]),
            "cost_to": self.choice([0.0, 5000.0, 1e6]),
        }
        for date_field in ("submitted", "lodged", "decided", "updated"):
            for bound in ("from", "to"):
                conditions[f"{date_field}_{bound}"] = date.fromisoformat(
                    self.choice(BOUNDARY_DATES[2:])
                )
        return {
            "filter_id": filter_id,
            **dict(self.sample(list(conditions.items()), filter_id % 4)),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate skewed input tables: a third of the records share one application number, and a quarter one parcel."""
    rng = _RandomDataGenerator(seed)
    amounts = [*EDGE_CASE_AMOUNTS, *NON_FINITE]
    deliveries = [
        {
            "delivery_id": delivery_id,
            "received_at": datetime(2026, 1, 1)
            + timedelta(hours=rng.randint(0, 200) * 12),
            **lowercase_keys(rng.record(amounts)),
        }
        for delivery_id in rng.sample(range(-50, 5000), 400)
    ]
    runs = [
        {
            "run_id": run_id,
            "started_at": datetime(2025, 10, 5, 2, 30, 0, 250)
            - timedelta(days=rng.randint(0, 25) * 9),
            "page_count": rng.choice([None, -1, 0, 1, 2, 3, 5, 80]),
            "sample_size": rng.choice([None, -5, 20, 500]),
            "updated_from": rng.choice(
                [None, "", "\u00a0", "2025-12-31", " 2026-01-15\n", "last week"]
            ),
        }
        for run_id in rng.sample(range(1000), 60)
    ]
    allowed = [
        {"field_name": field, "label": label}
        for field, labels in ALLOWED_LABELS.items()
        for label in labels
    ]
    field_types = {
        "Council": "object",
        "Council.CouncilName": "string",
        "CostOfDevelopment": "string",
        "Gone": "array",
    }
    return {
        "raw_applications": rng.with_copies(
            [lowercase_keys(rng.record(amounts)) for _ in range(700)]
        ),
        "application_updates": rng.with_copies(deliveries),
        "ingest_runs": runs[1:],
        "feed_pages": [page for run in runs for page in rng.pages(run)],
        "allowed_labels": [*allowed, allowed[0], allowed[14]],
        "label_synonyms": [
            dict(zip(("field_name", "variant_text", "label"), row)) for row in SYNONYMS
        ],
        "expected_fields": [
            {"field_path": path, "json_type": json_type}
            for path, json_type in field_types.items()
        ],
        "saved_filters": [rng.saved_filter(filter_id) for filter_id in range(40)],
    }

"""Small input tables covering the edge cases that their data contracts allow.

All data is synthetic, including the deliberately malformed feed lines. A third of the rows share one hot key,
timestamps tie, and every optional column contains nulls, NaN, infinities, or empty, padded or non-ASCII values.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta, timezone

from tallylake.schemas import PERMIT, TRIP
from tests.support import parse_utc

STATUSES = ["COMPLETED"] * 8 + ["REFUNDED", "CHARGEBACK", "FAILED", "INITIATED"] * 2
EDGE_CASE_STATUSES = [None, "", "completed", " REFUNDED"]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.125,
    -0.125,
    -7.5,
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a/b=c%20+*",
    "Ärger",
    "\U0001f600",
    "￮",
    "__HIVE_DEFAULT_PARTITION__",
]
DAYS = [
    date(2025, 12, 31),
    *(date(2026, 1, day) for day in (1, 2, 19, 20, 21, 22, 30)),
    date(2026, 2, 3),
]
BATCH_IDS = [1, 2, 4, 7, 8, 12, 13]
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "42",
    '"ping"',
    "[]",
    "{}",
    "timeout",
    '{"event_id": "e',
    '{"event_id": "x"} more',
]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(
        self, common_values: list, edge_cases: list = (None,), odd_share: float = 0.2
    ):
        return self.random.choice(
            edge_cases if self.random.random() < odd_share else common_values
        )

    def transaction(self) -> str:
        return self.pick(
            [f"t-{number}" for number in range(40)] + ["", "T-1", "t-1 ", "\U0001f600"],
            ["t-hot"],
            0.33,
        )

    def time(self, base_time: str = "2026-01-19"):
        offset = timedelta(
            hours=self.random.randrange(-8, 9) * 12,
            microseconds=self.pick([0], [-1, 1, 500_000]),
        )
        return self.pick([parse_utc(base_time) + offset], odd_share=0.1)

    def payment(self, odd_share: float = 0.2) -> dict:
        return {
            "merchant_id": self.pick(["m-1", "m-1", "m-2", "m-3"], EDGE_CASE_STRINGS),
            "customer_id": self.pick(["c-1", "c-2"], EDGE_CASE_STRINGS),
            "amount": self.pick([10.1, 20.2, 0.3, 1e9 + 0.01], EDGE_CASE_NUMBERS),
            "currency": self.pick(["NPR"], ["USD", None, ""]),
            "payment_method": self.pick(
                ["CARD", "WALLET_BALANCE", "BANK_TRANSFER_INSTANT"], EDGE_CASE_STRINGS
            ),
            "status": self.pick(STATUSES, EDGE_CASE_STATUSES, odd_share),
        }

    def event(self, event_id: str, odd_share: float = 0.1) -> dict:
        return {
            "event_id": event_id,
            "transaction_id": self.pick([self.transaction()], odd_share=odd_share),
            "event_type": self.pick(STATUSES),
            "event_timestamp": self.time(),
            "ingested_at": self.time(),
            **self.payment(odd_share),
        }

    def state_row(self, transaction_id: str | None, odd_share: float = 0.2) -> dict:
        last_event_fields = {
            "last_event_type": self.pick(STATUSES),
            "last_updated_at": self.time(),
        }
        return {
            "transaction_id": transaction_id,
            **self.payment(odd_share),
            **last_event_fields,
        }

    def with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 8)
            + rows[:1] * (len(rows) // 4)
        )
        self.random.shuffle(rows)
        return rows

    def deliveries(self) -> list[dict]:
        rows = []
        for index, day in enumerate(DAYS):
            for number in self.random.sample(range(220), 40):
                row = {
                    **self.event(
                        f"e-{number}", odd_share=0.1 if index % 3 == 0 else 0.01
                    ),
                    "dt": day,
                }
                if day >= date(2026, 1, 20):
                    row |= {
                        "bank_reference_number": self.pick([None], ["B1"]),
                        "routing_details": self.pick(["R1"]),
                    }
                rows.append(row)
        return self.with_copies(rows)

    def line(self, delivery: dict) -> dict:
        fields = {
            name: value
            for name, value in delivery.items()
            if value is not None or self.random.random() < 0.5
        }
        day = fields.pop("dt")
        for name in ("event_timestamp", "ingested_at"):
            if fields.get(name):
                local_time = fields[name].astimezone(
                    timezone(timedelta(minutes=self.random.choice([0, 345, -300])))
                )
                invalid_times = [
                    "2026-01-19",
                    "2026-01-19T10:00:00",
                    "2026-02-30T10:00:00Z",
                    "",
                    1768816800,
                ]
                fields[name] = self.pick(
                    [local_time.isoformat().replace("+00:00", "Z")], invalid_times, 0.1
                )
        if fields.get("amount") and not math.isfinite(fields["amount"]):
            fields["amount"] = self.random.choice(
                ["12.5", "NaN", "", True, [1], {"value": 1}, 7]
            )
        fields |= self.pick(
            [{}],
            [
                {"customer_id": 17},
                {"Amount": 1},
                {"größe": {"a": [None]}},
                {"event_id": None},
            ],
        )
        text = json.dumps(fields, ensure_ascii=self.random.random() < 0.5)
        return {
            "dt": day,
            "line": self.pick(
                [text], [f" {text}\t", f"{text}\r", f"[{text}]", text * 2, text[:-1]]
            ),
        }

    def followups(self) -> list[dict]:
        lines = [
            self.line(row)
            for row in {
                (row["dt"], row["event_id"]): row for row in self.deliveries()
            }.values()
        ]
        lines += [
            {"dt": self.random.choice(DAYS), "line": line} for line in MALFORMED_LINES
        ]
        delays = {
            day: [1, 2] if day == DAYS[3] else [0, 0, 0, -1, 1, 3] for day in DAYS
        }
        return [
            {
                **row,
                "arrived_on": row["dt"]
                + timedelta(self.random.choice(delays[row["dt"]])),
            }
            for row in lines
        ]

    def history(self) -> list[dict]:
        rows = []
        for batch_id in BATCH_IDS:
            for transaction_id in sorted({self.transaction() for _ in range(40)}):
                op = self.pick(["insert", "update"], ["delete"])
                values = (
                    {"transaction_id": transaction_id}
                    if op == "delete"
                    else self.state_row(transaction_id)
                )
                loaded_at = parse_utc("2025-12-14") + timedelta(
                    days=batch_id + self.pick([0], [-3, 2])
                )
                rows.append(
                    {**values, "op": op, "batch_id": batch_id, "loaded_at": loaded_at}
                )
        return rows

    def commits(self) -> list[dict]:
        tags = {
            2: {"pinned.by": "warehouse"},
            5: {"source.day": "2025-12-15"},
            9: {"pinned.by": "warehouse"},
        }
        untagged_summaries = [None, {}, {"pinned.by": None}]
        return [
            {
                "batch_id": batch_id,
                "parent_batch_id": batch_id - 1 or None,
                "committed_ms": 1_765_000_000_999 + batch_id * 86_400_000,
                "operation": "overwrite",
                "summary": tags.get(batch_id)
                or self.pick([{"wap.id": "job_01"}], untagged_summaries, 0.6),
            }
            for batch_id in (1, 2, 3, 4, 5, 8, 9, 12, 13, 15)
        ]

    def stages(self) -> list[dict]:
        rows = []
        for index, stage_id in enumerate(
            ["job_01", "job_03", "JOB_03", "x" * 300, *EDGE_CASE_STRINGS[1:]]
        ):
            is_faulty = index % 4 == 3
            keys = [
                self.pick([self.transaction()], odd_share=0.2 * is_faulty)
                for _ in range(3 + 5 * is_faulty)
            ]
            base_batch_id = self.pick([13], [8, 12], 0.3)
            staged_at = self.time("2026-01-02") or parse_utc("2026-01-02")
            for key in keys if is_faulty else sorted(set(keys)):
                change = {
                    **self.state_row(key, 0.2 * is_faulty),
                    "op": self.pick(["insert", "update"], ["delete"]),
                }
                rows.append(
                    {
                        "stage_id": stage_id,
                        **change,
                        "base_batch_id": base_batch_id,
                        "staged_at": staged_at,
                    }
                )
        return rows

    def trip(self) -> dict:
        double_columns = [
            field.name for field in TRIP if field.dataType.typeName() == "double"
        ]
        return {
            **{
                name: self.pick([0.5, 1.0, 2.75], EDGE_CASE_NUMBERS)
                for name in double_columns
            },
            "vendorid": self.pick([1, 2, 2]),
            "tpep_pickup_datetime": self.pick(
                [self.time("2021-05-04T12:00")],
                [parse_utc("1969-12-31T23:59:59.5")],
                0.05,
            ),
            "tpep_dropoff_datetime": self.time("2021-05-04"),
            "trip_distance": self.pick(
                [0.1, 1.0, 2.0, 2.5, 35.0, 36.0, 40.0], EDGE_CASE_NUMBERS
            ),
            "fare_amount": self.pick(
                [round(self.random.paretovariate(1.5) * 3, 2), 8.0], EDGE_CASE_NUMBERS
            ),
            "total_amount": self.pick([-3.3, -1.0, 12.0, 30.5], EDGE_CASE_NUMBERS),
            "airport_fee": self.pick([None], [math.nan]),
            "payment_type": self.pick([1, 2]),
            "source_month": self.random.choice(["2021-04", "2021-05", "2021-06"]),
        }

    def tables(self) -> dict[str, list[dict]]:
        boroughs = ["Manhattan", "Manhattan", "Queens", "Brooklyn", "Bronx"]
        strings = [*EDGE_CASE_STRINGS, "007", 'A "B" AVENUE FROM C\r\nTO\\D']
        code_commits = [
            dict(
                id=key,
                name=self.pick(["Fix"], ["fix"]),
                state="Open",
                additions=1,
                deletes=0,
                load_no=load_no,
            )
            for load_no in (2, 9, 10, 11)
            for key in self.random.sample(range(40), 15)
        ]
        logs = [
            {
                "level": self.pick(
                    ["info", "error", "ERROR"], [*EDGE_CASE_STRINGS, "é" * 300]
                ),
                "event_time": self.pick(
                    [
                        parse_utc("2026-01-29T09:30"),
                        parse_utc("2026-01-29T09:29:59"),
                        parse_utc("2026-01-30"),
                    ]
                ),
                "message": self.pick(["done"], EDGE_CASE_STRINGS),
                "call_stack": self.random.choice(
                    [None, [], ["f", "g"], [None], ["f", None]]
                ),
            }
            for _ in range(120)
        ]
        permits = [
            {
                **{name: self.random.choice(strings) for name in PERMIT.names[:-1]},
                "borough": self.pick(boroughs, strings),
            }
            for _ in range(60)
        ]
        requests = [
            dict(
                request_id=i,
                transaction_id=self.pick([self.transaction()]),
                requested_at=self.time("2025-12-20"),
            )
            for i in range(60)
        ]
        return {
            "payment_events": self.deliveries(),
            "payment_lines": self.with_copies(
                [
                    self.line(row)
                    for row in {
                        (row["dt"], row["event_id"]): row for row in self.deliveries()
                    }.values()
                ]
                + [
                    {"dt": self.random.choice(DAYS), "line": line}
                    for line in MALFORMED_LINES
                ]
                + [
                    {"dt": date(2026, 1, 5), "line": " "},
                    {"dt": date(2026, 1, 6), "line": "timeout"},
                ]
            ),
            "event_log": self.with_copies(
                [self.event(f"e-{number}") for number in range(190, 290)]
            ),
            "transaction_state": [
                self.state_row(key)
                for key in sorted({self.transaction() for _ in range(70)})
            ],
            "transaction_history": self.history(),
            "table_commits": self.commits(),
            "staged_changes": self.stages(),
            "correction_requests": requests,
            "taxi_trips": self.with_copies([self.trip() for _ in range(400)]),
            "film_permits": self.with_copies(permits),
            "code_commits": self.with_copies(code_commits),
            "app_logs": self.with_copies(logs),
            "followup_lines": self.with_copies(self.followups()),
            "recovered_history": [
                {**row, "op": self.pick([row["op"]], ["", "DELETE"])}
                for row in self.history()
            ],
        }

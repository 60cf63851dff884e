"""Synthetic snapshot with frequent ties, nulls, duplicates, malformed lines and unusual keys.

Values are sampled from low-cardinality sets to maximize collisions between rows.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from lakeprep.profiles.extract import EXTRACT_COLUMNS
from lakeprep.profiles.schema import ARCHIVE_SCHEMA
from lakeprep.sources.literals import create_local_df
from lakeprep.sources.snapshot import TABLE_SCHEMAS

SYNCS = [f"sync_{n}" for n in range(1, 25)]
SYNC_TABLES = ["pageviews", "pageviews", "users", "users", "user_migrations", "Odd é"]
DAYS = ["20191207", "20191208", "20191209"]
DATES = ["2019-11-19", "2019-11-20", "2019-12-08", "2019-12-09"]
FILE_NAMES = [
    "a.json",
    "b.json",
    "c.json",
    "retry/a.json",
    "retry",
    "_MANIFEST",
    "_late é+%20.gz",
    "/a.json",
    "",
]
MALFORMED_LINES = ["", " \t", "[{}]", "null", '{"user_id": 1', '{"time": 1} x']


class EdgeCaseSnapshot:
    """Generates reproducible test data for all snapshot tables from a single seed."""

    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)

    def write(self, spark: SparkSession, output_dir: Path) -> None:
        """Write each snapshot table to ``output_dir`` as Parquet."""
        tables = (
            self._profile_tables()
            | self._store_tables()
            | self._catalog_tables()
            | self._extract_tables()
        )
        for name, rows in tables.items():
            create_local_df(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
                str(output_dir / f"{name}.parquet")
            )

    def _pick(self, *values):
        return self.rng.choice(values)

    def _maybe(self, *values):
        return self._pick(*values, None)

    def _some(self, factory: Callable) -> list | None:
        return self._maybe(
            [],
            *(
                [self._maybe(factory(), factory(), factory()) for _ in range(n)]
                for n in (1, 2, 5)
            ),
        )

    def _time(self) -> datetime:
        return datetime(2019, 12, 8) + timedelta(
            days=self.rng.randrange(3), minutes=self._pick(0, 30, 61, 1439)
        )

    def _keys(self, count: int, *segment_choices: Iterable[str]) -> set[str]:
        return {
            "".join(self._pick(*choices) for choices in segment_choices)
            for _ in range(count)
        }

    def _listing(self, keys: set[str]) -> list[tuple]:
        return [
            (key, self._time(), self._pick(0, 10, 10), self._pick("x", "x", "y"))
            for key in sorted(keys)
        ]

    def _line(self, record: dict) -> str:
        payload = {
            name: value for name, value in record.items() if self.rng.random() < 0.9
        }
        return (
            self._pick(*MALFORMED_LINES)
            if self.rng.random() < 0.15
            else json.dumps(payload, ensure_ascii=False)
        )

    def _lines(self, keys: set[str], record_factory: Callable[[], dict]) -> list[tuple]:
        files = {
            key: [self._line(record_factory()) for _ in range(self._pick(0, 1, 4))]
            for key in sorted(keys)
        }
        return [
            (key, line_number, line)
            for key, lines in files.items()
            for line_number, line in enumerate(lines + lines[2:3], start=1)
            if not key.endswith("/")
        ]

    def _profile(self, format_name: Callable[[str], str] = str) -> dict:
        def fields(**values):
            return {format_name(name): value for name, value in values.items()}

        def make_enrollment_event():
            return fields(
                lastServiceTierChange=maybe(
                    "2018-01-31",
                    "2019-02-28",
                    "2019-02-30",
                    "2019-06-01",
                    "",
                    "0000-00-00",
                ),
                serviceTier=maybe("ma", "ma", "MA", "ae"),
                enrollmentChannel=maybe("web", "phone", "", "écran"),
                enrollmentReason=maybe("hire", "Zeal", "\U0001f600", "Ａ"),
            )

        maybe, some = self._maybe, self._some
        ids = (
            maybe("u1", "u2", "007", ""),
            maybe("p1", "p2", "p3"),
            maybe("RK01", "RK02", "rk01"),
        )
        user_id, plan_owner_id, record_keeper_id = self._pick(
            ids, ids, ("u1", "p1", "RK01")
        )
        accounts = some(
            lambda: fields(
                investmentObjective=maybe("I", "I", "i", "G"),
                payoutAmount=maybe(0.0, -2.5, 10.25),
            )
        )
        stoplights = fields(
            investmentStoplight=maybe("green", " Yellow ", "blue", "red,"),
            initialInvestmentStoplight=maybe("red", "RED", ""),
            outsideAccountHoldings=some(
                lambda: fields(assetId=maybe("x", "y"), marketValue=maybe(1.0, 2.0))
            ),
            companyStockStoplightData=maybe(
                fields(unrestrictedCompanyStockPercent=maybe(0.5))
            ),
        )
        return fields(
            userId=user_id,
            planOwnerId=plan_owner_id,
            recordKeeperId=record_keeper_id,
            datenum=self._pick("20190915", "20191001", "20191015", "20191101"),
            serviceTier=maybe("ma", "ae"),
            userStatus=maybe("active", "", "null", ' a,"b"\r\nc\\ '),
            lastUpdated=maybe("2019-01-01T00:00:00Z", "2019-02-01T00:00:00Z"),
            salary=maybe(0.0, -1.0, 0.1 + 0.2),
            savings=maybe(1e15, 3.5),
            initContribPct=maybe(0.05),
            personalizationData=some(lambda: "goal"),
            enrollmentData=maybe(
                *(
                    fields(enrollmentEvents=some(make_enrollment_event))
                    for _ in range(3)
                )
            ),
            accounts=(
                None
                if accounts is None
                else {f"A{self.rng.randrange(2500)}": account for account in accounts}
            ),
            stoplightData=maybe(stoplights),
        )

    def _delivered_profile(self) -> dict:
        contribution = self._maybe(0.05, 1, {"double": 0.5}, {"double": None}, "much")
        return self._profile() | {
            "initContribPct": contribution,
            "age": self._maybe(30, 40, "old"),
        }

    def _event(self) -> dict:
        int_fields = (
            "user_id",
            "event_id",
            "session_id",
            "job_id",
            "household_id",
            "last_modified",
        )
        return {name: self._maybe(*range(6)) for name in int_fields} | {
            "from_user_id": self.rng.randrange(40),
            "to_user_id": self.rng.randrange(50),
            "time": self._maybe(
                -1, 1_575_763_199_999, 1_575_763_200_000, 1_575_900_000_000
            ),
            "status": self._maybe("failed", "done"),
            "segment": self._maybe("", "new"),
            "path": self._maybe("/", "/a"),
            self._pick("mixed", "Mixed", "a b", "datenum"): self._maybe(
                1, 1.5, True, "x", [], {"a": 1}
            ),
        }

    def _manifest(self) -> str:
        def make_entry(name, count):
            return {
                "name": name,
                "columns": [
                    *(f"c{n}" for n in range(count - 1)),
                    self._maybe("time", "c0", "Time"),
                ],
            }

        pageview_column_count, user_column_count = self._pick(
            (33, 6), (33, 6), (33, 6), (39, 9), (33, 13), (33, 7)
        )
        first, last = (
            self._maybe(
                {},
                {"name": "x"},
                make_entry("x", 2),
                make_entry("Odd é", 2),
                make_entry("users", 6),
            )
            for _ in "12"
        )
        text = json.dumps(
            {
                "tables": [
                    first,
                    make_entry("pageviews", pageview_column_count),
                    make_entry("users", user_column_count),
                    last,
                ]
            },
            indent=1,
        )
        return (
            text
            if self.rng.random() < 0.85
            else self._pick(text[:-1], "{}", '{"tables": [{"name": "users"}]}')
        )

    def _profile_tables(self) -> dict[str, list]:
        archive = [
            [row.get(name) for name in ARCHIVE_SCHEMA.names]
            for row in map(self._profile, [str.lower] * 500)
        ]
        delivered_keys = self._keys(
            80,
            [
                "rni/recordkeeperid=RK01/",
                "rni/recordkeeperid=RK01/",
                "rni/recordkeeperid=007/",
                "rni/",
            ],
            ["planownerid=alder/", "planownerid=Al é/", "planownerid=p1/"],
            [f"datenum={day}/" for day in DAYS[1:]],
            FILE_NAMES,
        )
        landing_keys = self._keys(
            60, ["rni/RK01/", "rni/007/", "rni/", "rni//"], ["p1/", "Al é/"], FILE_NAMES
        )
        return {
            "profiles": archive + archive[:60],
            "profile_lines": self._lines(delivered_keys, self._delivered_profile),
            "landing_files": [
                (
                    *row,
                    "".join(
                        f"{line}\n"
                        for _, _, line in self._lines({row[0]}, self._delivered_profile)
                    ),
                )
                for row in self._listing(landing_keys | {"rni/", "other/a/b/c"})
            ],
            "movies": [
                (
                    self._maybe("", "#a", ' "b",\r\n'),
                    self._maybe(" 1999", "-5", "+7", "1e3", ""),
                    self._maybe(1.5, 9.0),
                )
                for _ in range(100)
            ],
        }

    def _store_tables(self) -> dict[str, list]:
        table_dirs = [f"/{table}/" for table in SYNC_TABLES]
        partition_dirs = [f"datenum={day}/" for day in [*DAYS, "unknown"]]
        export_keys = self._keys(
            400,
            SYNCS[1:],
            [*table_dirs, "/"],
            [*FILE_NAMES, "users/a.json", "property_definitions.json"],
        )
        manifests = self._listing(
            {f"manifests/{sync}.json" for sync in [*SYNCS[:-2], "old/sync_1"]}
            | {"manifests/"}
        )
        lake_keys = (
            self._keys(
                120,
                ["heap/lpw", "heap/lpw", "heap/"],
                table_dirs,
                partition_dirs,
                FILE_NAMES,
            )
            | self._keys(
                80,
                ["fees/", "data-quality/", "rnl/", "fees2/"],
                [*partition_dirs, ""],
                FILE_NAMES,
            )
            | self._keys(
                40,
                ["eventbus/household_job_updated/"],
                [*(f"date={day}/" for day in DATES), ""],
                FILE_NAMES,
            )
        )
        marker_keys = {
            f"heap/manifests/{sync}.json" for sync in [*SYNCS[::3], "sync_99"]
        }
        vendor_objects = self._listing(export_keys) + manifests
        notifications = [
            (self._pick(1, 2), key, size, self._pick(time, self._time()))
            for key, time, size, _ in vendor_objects * 2
        ]
        return {
            "vendor_objects": vendor_objects,
            "sync_manifests": [
                (key, time, self._manifest()) for key, time, _, _ in manifests
            ],
            "sync_lines": self._lines(export_keys, self._event),
            "object_notices": [
                (*row, self._time()) for row in notifications if self.rng.random() < 0.8
            ],
            "lake_objects": self._listing(
                lake_keys
                | marker_keys
                | {"raw/20191209/rni/rni_user/RK01_20191209.csv"}
            ),
            "lake_lines": self._lines(lake_keys, self._event),
        }

    def _catalog_tables(self) -> dict[str, list]:
        columns = [
            None,
            (None, "string"),
            ("time", "string"),
            ("time", "bigint"),
            ("mixed", "double"),
            ("gone", None),
        ]
        tables = [
            (
                "eventbus",
                "household_job_updated",
                "eventbus/household_job_updated/",
                "date",
                columns,
            ),
            ("datalake_raw", "heap_lpw_users", "heap/lpw/users/", "datenum", columns),
            ("datalake_raw", "fees", "fees", "datenum", columns),
            ("datalake_raw", "rnl", "rnl/", None, None),
            ("Old-Lake", "fees", "fees/", "datenum", [("MIXED", "array")]),
            ("datalake_raw", "view", None, None, []),
        ]
        return {
            "catalog_tables": [
                (*table[:3], "text", None, "json_serde", *table[3:]) for table in tables
            ],
            "catalog_partitions": [
                (
                    database,
                    name,
                    value,
                    self._pick(
                        f"{location}{key}={value}/", f"{location}{key}={value}", "fees/"
                    ),
                    self._time(),
                )
                for database, name, location, key, _ in [
                    *tables,
                    ("datalake_raw", "dropped", "rnl/", "datenum", None),
                ]
                for value in (DATES if key == "date" else DAYS)[1:3]
            ],
        }

    def _extract_tables(self) -> dict[str, list]:
        def make_row() -> str:
            ids = [
                self._pick("u1", '"u2"', ""),
                self._pick("RK01", "RK02"),
                self._pick("p1", "p2", ""),
            ]
            fields = ids + [self._pick(*choices) for choices in column_choices]
            return ",".join(
                self._pick(
                    fields, fields, fields, fields[1:], [*fields[:-1], 'stray"quote']
                )
            )

        value_sets = [
            ("", '""'),
            ("1", "+2", '"3"'),
            ("1", "1e3", ".5"),
            ("True", "false"),
            (" 1", '"a,""b""\r\nc"', "0"),
        ]
        column_choices = [
            value_sets[i % len(value_sets)] for i in range(len(EXTRACT_COLUMNS) - 3)
        ]
        header = ",".join(EXTRACT_COLUMNS)
        keys = self._keys(
            12,
            ["raw/20190915/", "raw/20191001/"],
            ["rni/rni_user/"],
            "abc",
            [".csv", ""],
        )
        files = {
            key: [
                header,
                *(
                    self._pick(make_row(), make_row(), make_row(), header)
                    for _ in range(self._pick(0, 20))
                ),
            ]
            for key in sorted(keys)
        }
        files["raw/20191015/rni/rni_user/other.csv"] = [
            "Age,AGE,extra",
            "1,x,",
            "2.5,y,",
        ]
        return {
            "extract_lines": [
                (key, 3 * n, line)
                for key, rows in files.items()
                for n, line in enumerate(rows, 1)
            ]
        }

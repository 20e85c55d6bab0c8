"""Small test warehouses. All names, ids and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from repostnet.sources.tables import SCHEMAS, table_path

START = datetime(2024, 3, 4, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_BLANK_NAMES = [None, "", " ", "   "]
_EDGE_CASE_NAMES = [
    "null",
    "0",
    "a~",
    "b_",
    "a,b",
    'q"x',
    "x:1",
    "x",
    "y",
    "xy",
    "\t",
    "　",
    "a\\",
]
_UNICODE_AND_LONG_NAMES = [
    "Éve",
    "éVE",
    "Ｅｖｅ",
    "Ева",
    "风声",
    "风🍜",
    "风🍜声",
    "e ve",
    "long" * 80,
]
_IDS = [None, "", "0", "0", "00", "1", "10", "9", "x"]
_COUNTS = [None, 0, -3, 1, 1, 1, 2, 2, 5, 9, 2**31 - 1]
_COUNT_TEXTS = [
    "+2",
    "007",
    "-0",
    "1.5",
    "1e3",
    "n/a",
    "",
    "9" * 21,
    "0" * 30 + "4",
    "１",
    "3\x7f",
]
# 32-bit ids of ring0-ring8, user0-user9, "hub" and "a~"/"b_" (a collision), plus two unmatched ids.
_LISTED_IDS = [
    *range(108_518_400, 108_518_409),
    *range(111_578_565, 111_578_575),
    103_669,
    3133,
    0,
    -7,
]


def write_rows(path: Path | str, table: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of a warehouse table."""
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_warehouse(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every warehouse table, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(table_path(str(data_dir), table), table, tables.get(table, []))
    return str(data_dir)


class RecordGenerator:
    """Generates random graph records with a hub, a dense cluster, chains, cycles and edge cases."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def spelling(self, name: str) -> str:
        variants = [
            name,
            name,
            name,
            name.upper(),
            f" {name}",
            f"{name[0]} {name[1:]} ",
        ]
        return self.random.choice(variants)

    def name(self) -> str | None:
        user_names = [f"user{self.random.randrange(self.random.choice([14, 150]))}"]
        pools = [
            _BLANK_NAMES,
            _EDGE_CASE_NAMES,
            _UNICODE_AND_LONG_NAMES,
            ["hub"],
            user_names,
        ]
        name = self.random.choice(self.random.choices(pools, [1, 1, 1, 3, 14])[0])
        return self.spelling(name) if name else name

    def account_id(self) -> str | None:
        return self.random.choice(
            [self.random.choice(_IDS), str(self.random.randrange(2000))]
        )

    def post(self) -> tuple:
        return self.account_id(), self.name(), self.random.choice(_COUNTS)

    def relation(self, head: str | None = None, tail: str | None = None) -> tuple:
        digest = self.random.choice(
            [None, "", "ab", "AB", *[f"{self.random.random():.6f}"] * 20]
        )
        endpoints = (
            self.account_id(),
            head or self.name(),
            self.account_id(),
            tail or self.name(),
        )
        return digest, *endpoints, self.random.choice(_COUNTS)

    def relations(self, n: int) -> list[tuple]:
        edges = [(f"chain{i:02}", f"chain{i + 1:02}") for i in range(25)]
        edges += [(f"ring{i}", f"ring{(i + 1) % 9}") for i in range(9)]
        edges += [(f"bot{i}", f"user{j}") for i in range(5) for j in range(5 + i // 2)]
        edges += [
            ("loner", "LONER"),
            ("c~", "left"),
            ("d_", "right"),
            ("ring3", "chain20"),
        ]
        rows = [self.relation(*edge) for edge in edges] + [
            self.relation() for _ in range(n)
        ]
        return self.with_repeats(rows)

    def cluster_list(self) -> list[int]:
        start = self.random.randrange(len(_LISTED_IDS))
        return self.random.choices(
            _LISTED_IDS[start : start + 4], k=self.random.randint(1, 6)
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def line(self, record: tuple) -> str:
        fields = ["" if field is None else str(field) for field in record]
        csv_line = ",".join(fields)
        malformed_lines = [
            "",
            " \t\x01",
            csv_line + ",",
            csv_line + "\r",
            csv_line[: len(csv_line) // 2],
            "\x00\t, \r".join(fields),
            ",".join([*fields[:-1], self.random.choice(_COUNT_TEXTS)]),
            ",".join([*fields[:-1], self.random.choice(_COUNT_TEXTS)]),
        ]
        return (
            csv_line
            if self.random.random() < 0.7
            else self.random.choice(malformed_lines)
        )

    def lines(self, records: list[tuple]) -> list[tuple]:
        texts = self.with_repeats([self.line(record) for record in records])
        return [
            (line_no, f"part {line_no % 3}.csv", text)
            for line_no, text in enumerate(texts)
        ]

    def events(self, records: list[tuple]) -> list[tuple]:
        jitter = timedelta(microseconds=1)
        delays = [
            timedelta(minutes=minutes)
            for minutes in (0, 0, 0, 10, 30, 60, -20, 1440, 2000)
        ]
        events = []
        for event_id, record in enumerate(records):
            minutes = 10 * self.random.randrange(30) + 1440 * self.random.randrange(2)
            logged_at = START + timedelta(minutes=minutes)
            seen_at = (
                logged_at
                - self.random.choice(delays)
                - jitter * (self.random.random() < 0.2)
            )
            events.append(
                (event_id, logged_at, None if event_id % 13 == 0 else seen_at, *record)
            )
        return self.with_repeats(events)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of an edge-case warehouse, keyed by table name."""
    gen = RecordGenerator(seed)
    choice = gen.random.choice
    new_edges = [
        ("loner", "chain07"),
        ("left", "newcomer"),
        ("new1", "new2"),
        ("!first", "ring2"),
    ]
    feed_rows = [gen.relation(*edge) for edge in new_edges] + [
        gen.relation() for _ in range(300)
    ]
    watchlist = [None, " ", "nobody", "H UB", "hub", "chain00", "loner", "user3"]
    return {
        "post_lines": gen.lines([gen.post() for _ in range(200)]),
        "prior_post_lines": gen.lines([gen.post() for _ in range(200)]),
        "relation_lines": gen.lines(gen.relations(200)),
        "posts": gen.with_repeats([gen.post() for _ in range(120)]),
        "relations": gen.relations(300),
        "post_feed": gen.events([gen.post() for _ in range(300)]),
        "relation_feed": gen.events(feed_rows),
        "account_reviews": [
            (
                review_id,
                gen.name(),
                choice([True, False, False, None]),
                choice([True, False, None]),
            )
            for review_id in range(40)
        ]
        + [(40, "chain10", True, False), (41, "CHAIN 00", True, True)],
        "watchlist": list(enumerate(watchlist)),
        "cluster_lines": gen.lines([gen.cluster_list() for _ in range(25)]),
    }


def write_edge_case_warehouse(data_dir: Path, seed: int = 7) -> str:
    return write_warehouse(data_dir, **generate_edge_case_tables(seed))

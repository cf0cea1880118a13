"""Small synthetic tables of edge-case rows. All names, contacts and corrupt values are fictional.

Keys are skewed: one entity, indicator, respondent and instructor each account for about a third of
the rows. Values have low cardinality, so that ties, duplicates and boundary cases are frequent.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from civiclake.operators.frames import create_small_df
from civiclake.sources.feeds import FEEDS, SCORES, Feed

_LOAD_COLUMNS = {"_ingest_ts": "timestamp_ntz", "_source_file": "string"}
TABLE_COLUMNS = {
    **{feed.name: {**feed.columns, **_LOAD_COLUMNS} for feed in FEEDS},
    "landing_lines": {
        "file_name": "string",
        "source_name": "string",
        "delivery_no": "int",
        "modified_ts": "timestamp_ntz",
        "line_no": "bigint",
        "line_text": "string",
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_ROW_COUNTS = dict(zip(FEEDS, (160, 90, 3000, 3000, 700)))
_LOAD_TIMESTAMPS = [
    datetime(2023, 1, 5, 2) + timedelta(days=45 * n, hours=hours)
    for n in range(25)
    for hours in (0, 21)
] + [
    datetime(2025, 1, 1),
    datetime(2025, 10, 1),
    datetime(2026, 1, 30, 23, 59, 59, 999999),
]

_LABELS = (
    ["Health"] * 6
    + ["Trade"] * 4
    + [" Health ", "HEALTH", "Health\t", "\xa0Trade", "", "  "]
)
_TEXTS = [*_LABELS, 'say "hi", twice', "back\\slash", "صحة", "～", "😀"]
_MEASURES = [
    "12",
    " 8 ",
    "-3.5",
    "1.5e1",
    ".5",
    "0",
    "NaN",
    "-Infinity",
    "5%",
    "1,250",
    "n/a",
    "",
]
_WORDS = "slow SLOW queue rude helpful Straße éloigné المكتب 窓口は三階 a to x9y don't".split()
_CHOICES = {
    "status": ["Active"] * 6
    + [" Active", "active", "Merged", "INACTIVE"]
    + ["Completed "] * 5,
    "measurement_frequency": [
        "Monthly",
        " monthly",
        "QUARTERLY",
        "Semi-Annual",
        "Annual",
        "Daily",
    ],
    "would_recommend": [
        " Yes ",
        "Y",
        "TRUE",
        "1",
        "no",
        "N",
        "False",
        "0",
        "1.0",
        "yes\t",
        "",
    ],
    "instructor_name": ["Ada Vek"] * 9
    + [" ada vek", "TBD", " ", *(f"T{n}" for n in range(18))],
    **dict.fromkeys(
        ["baseline_value_2023", "variance_percentage", "duration_hours"], _MEASURES
    ),
    **dict.fromkeys(
        SCORES, [*map(float, range(11)), 4.5, 7.25, -3.0, 11.5, math.nan, math.inf]
    ),
}


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all six tables as Parquet. Missing tables are empty and missing values are null."""
    for name, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def make_raw_df(spark, feed: Feed, *rows: dict):
    """Build a raw DataFrame for a feed, with defaults for the ingestion metadata columns."""
    columns = TABLE_COLUMNS[feed.name]
    records = [
        {"_ingest_ts": datetime(2024, 1, 1), "_source_file": "a.csv", **row}
        for row in rows
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return create_small_df(
        spark, [[row.get(name) for name in columns] for row in records], schema
    )


def awkward(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {feed.name: _generate_raw_rows(rng, feed) for feed in FEEDS}
    tables["landing_lines"] = [
        line for feed in FEEDS for line in _generate_landing_lines(rng, feed)
    ]
    return tables


def _generate_raw_rows(rng: random.Random, feed: Feed) -> list[dict]:
    records = [_record(rng, feed) for _ in range(_ROW_COUNTS[feed])]
    records += rng.choices(records, k=len(records) // 5)
    rows = [
        {
            **record,
            "_ingest_ts": rng.choice(_LOAD_TIMESTAMPS),
            "_source_file": rng.choice("abc") + ".csv",
        }
        for record in records
    ]
    return rows + rng.choices(rows, k=len(rows) // 10)


def _record(rng: random.Random, feed: Feed) -> dict:
    record = {name: _value(rng, feed, name) for name in feed.columns}
    if "end_date" in record:
        days = rng.choice([-2, 0, 0, 1, 4, 14, 40, 400])
        record["end_date"] = record["start_date"] + timedelta(days=days)
    return {
        name: None if rng.random() < 0.05 else value for name, value in record.items()
    }


def _value(rng: random.Random, feed: Feed, column: str):
    def sample_skewed_id(max_id: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)

    if column in _CHOICES:
        return rng.choice(_CHOICES[column])
    if column == "entity_id":
        return rng.choice(["ENT-{}"] * 18 + ["ent-{}", " ENT-{}"]).format(
            sample_skewed_id(45)
        )
    if column == "indicator_id":
        return rng.choice(["IND-{}"] * 19 + [""]).format(sample_skewed_id(25))
    if column == "beneficiary_id":
        return 10**11 + sample_skewed_id(900)
    if column == feed.key:
        return f"ID-{rng.randrange(_ROW_COUNTS[feed])}"
    if column == "contact_email":
        email_template = rng.choice([" Desk{}@X.example", "desk{}@x.example", "none"])
        return email_template.format(rng.randrange(300))
    if column == "contact_phone":
        return rng.choice(["+99 9555 {:03d}", "00999555{:03d}", "000{}"]).format(
            rng.randrange(300)
        )
    if column == "additional_comments":
        return rng.choice([" ", ", "]).join(rng.choices(_WORDS, k=rng.randrange(5)))
    return {
        "date": date(2023, 1, 1) + timedelta(days=rng.randrange(1096)),
        "int": rng.choice([-1, 0, 3, 10, 10, 12, 25, 2**31 - 1]),
        "double": rng.choice(
            [0.0, -40.0, 100.0, math.nan, -math.inf, *map(float, range(90, 112))]
        ),
        "string": rng.choice(_TEXTS if column.endswith(("_en", "notes")) else _LABELS),
    }[feed.columns[column]]


def _generate_landing_lines(rng: random.Random, feed: Feed) -> list[dict]:
    """Generate the lines of three deliveries, covering every known source file variant."""
    base_cols = list(feed.columns)
    all_cols = [
        *base_cols,
        "wait_minutes",
        "form_version",
        "never filled",
        "flag.a",
        "late_date",
    ]
    typed = {
        "wait_minutes": ["5", "+12", ""],
        "form_version": ["7"],
        "flag.a": ["TRUE", "false"],
    }
    mixed = {
        "wait_minutes": ["5", "2.5", "unknown"],
        "form_version": ["7", "v2, short"],
        "flag.a": ["yes", "true"],
        "late_date": ["2026-02-28", ""],
    }

    def make_csv(
        columns: list[str], extra_values: dict, header: str | None = None
    ) -> list[str]:
        records = [
            _generate_csv_line(rng, feed, columns, extra_values) for _ in range(25)
        ]
        return [header or ",".join(columns), *records]

    first_csv = make_csv(base_cols, {})
    shuffled_cols = rng.sample(all_cols, len(all_cols))
    bom_header = "\ufeff" + ", ".join(shuffled_cols).upper()
    files = {
        (1, "first.csv"): first_csv,
        (1, "empty at first.csv"): [None],
        (1, "_a+b %41 [x].csv"): [
            *make_csv(base_cols[:-2], {}),
            "",
            " \t",
            ",".join(base_cols[:-2]),
        ],
        (2, "copy.csv"): [first_csv[0], None, *first_csv[1:]],
        (2, "same lines, other order.csv"): [first_csv[0], *reversed(first_csv[1:])],
        (2, "windows.csv"): [
            f"{line}\r" for line in [*make_csv(shuffled_cols, typed, bom_header), ""]
        ],
        (2, "twice.csv"): make_csv(
            [*base_cols, "lost", base_cols[1].upper()], {"lost": ["1"]}
        ),
        (5, "first.csv"): make_csv([*base_cols, "too_late"], {"too_late": ["1"]}),
        (5, "empty at first.csv"): make_csv(base_cols, {}),
        (5, "header.csv"): [",".join([*base_cols, "announced"])],
        (5, "../old.gz"): [None, *make_csv(all_cols, mixed)],
    }
    return [
        {
            "file_name": file_name,
            "source_name": feed.name,
            "delivery_no": delivery_no,
            "modified_ts": datetime(2026, 1 if "old" in file_name else delivery_no, 10),
            "line_no": 70_000 * line_no,
            "line_text": line_text,
        }
        for (delivery_no, file_name), lines in files.items()
        for line_no, line_text in enumerate(lines)
    ]


def _generate_csv_line(
    rng: random.Random, feed: Feed, columns: list[str], extra_values: dict
) -> str:
    record = _record(rng, feed) | {
        name: rng.choice(values) for name, values in extra_values.items()
    }
    for name, dtype in feed.columns.items():
        if dtype != "string" and rng.random() < 0.1:
            record[name] = rng.choice(
                ["n/a", "7,5", "2026-02-30", "05/03/2026", "2026-3-5"]
            )
    fields = [record.get(name) for name in columns]
    buf = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
    csv.writer(buf, quoting=quoting).writerow(
        rng.choice([fields] * 8 + [fields[:-3], fields * 2])
    )
    return buf.getvalue().removesuffix("\r\n")

"""Helpers for building test data sources. All people, drugs and records are synthetic."""

import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows in schema order. Missing trailing values are null; dates may be ISO strings."""
    columns = {}
    for position, (name, data_type) in enumerate(TABLE_SCHEMAS[table_name].items()):
        values = [row[position] if position < len(row) else None for row in rows]
        if data_type == "date":
            values = [
                date.fromisoformat(value) if isinstance(value, str) else value
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def add_file(folder: Path | str, table_name: str, rows: list[tuple]) -> Path:
    """Append rows to a source table as a new Parquet part file and return its path."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), part_file)
    return part_file


def write_source(folder: Path, **tables: list[tuple]) -> str:
    """Write a source with the given rows. Omitted tables are empty, except ``cdm_source``, which gets a default name."""
    for table_name in TABLE_SCHEMAS:
        add_file(
            folder,
            table_name,
            tables.get(table_name, [("test",)] if table_name == "cdm_source" else []),
        )
    return str(folder)


def with_row_ids(rows: list[tuple]) -> list[tuple]:
    """Prepend a sequential, 1-based ID to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def generate_dirty_tables(seed: int, num_people: int = 150) -> dict[str, list[tuple]]:
    """Generate random tables with frequent data quality issues of every kind and many dates on rule boundaries."""
    rng = random.Random(seed)
    anchor_dates = [
        date(2008, 1, 1),
        date(2010, 7, 1),
        date(2012, 12, 31),
        date(2015, 2, 28),
        date(2022, 12, 31),
    ]
    day_offsets = [
        -365,
        -180,
        -30,
        0,
        0,
        30,
        90,
        180,
        335,
        365,
        365,
        365,
        395,
        455,
        545,
        730,
        730,
        1095,
    ]
    durations = [-400, -1, 0, 0, 1, 29, 30, 59, 60, 89, 180, 365]
    drug_ids = [101, 101, 101, 102, 102, 103, 104, 105, 106, 2**40, 0, -1, None]
    gender_ids = [1] * 6 + [2] * 6 + [3, 4, 5, None]

    def pick_person_id() -> int:
        return rng.choice(
            [1, 2, rng.randrange(1, num_people + 6)]
            + [rng.randrange(1, num_people + 1)] * 17
        )

    def maybe_corrupt(value, *dirty_values):
        return rng.choice(dirty_values) if rng.random() < 0.06 else value

    def pick_date(person_id: int) -> date:
        return anchor_dates[person_id % len(anchor_dates)] + timedelta(
            rng.choice(day_offsets) + rng.choice([-1, 0, 0, 1])
        )

    def make_interval(
        person_id: int, long_durations: tuple[int, ...] = ()
    ) -> tuple[date | None, date | None]:
        start = pick_date(person_id) - timedelta(365 if long_durations else 0)
        end = start + timedelta(rng.choice(durations + list(long_durations)))
        return maybe_corrupt(start, None, date(1970, 1, 1)), maybe_corrupt(
            end, None, date(2099, 12, 31), date(9999, 12, 31)
        )

    def make_period(person_id: int) -> tuple:
        return person_id, *make_interval(
            person_id, (364, 730, 731, 1460, 1461, 3000) * 3
        )

    def make_load_timestamp(person_id: int) -> datetime:
        midnight = datetime.combine(pick_date(person_id), time(), timezone.utc)
        return midnight + timedelta(microseconds=rng.choice([-1, 0]))

    def make_era(person_id: int) -> tuple:
        return (
            person_id,
            rng.choice(drug_ids),
            *make_interval(person_id),
            1,
            make_load_timestamp(person_id),
        )

    def make_episode(person_id: int) -> tuple:
        return (
            rng.choice([1, 1, 2, 3, -7]),
            person_id,
            *make_interval(person_id),
            make_load_timestamp(person_id),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(all_rows, len(all_rows))

    def make_upload_line(person_id: int) -> str | None:
        start, end = make_interval(person_id)
        return maybe_corrupt(
            f'{rng.choice([2, 9001])},"{person_id}", {start},{end or "NA"}\r',
            None,
            "",
            "3,x,,",
            "3;4",
        )

    periods = with_row_ids(
        with_duplicates([make_period(pick_person_id()) for _ in range(2 * num_people)])
    )
    eras = [make_era(pick_person_id()) for _ in range(14 * num_people)]
    episodes = [make_episode(pick_person_id()) for _ in range(4 * num_people)]
    changes = [
        (
            maybe_corrupt(rng.choice("IUUD"), None, "u", "?"),
            rng.randrange(len(periods) // 2, len(periods) + 30),
            *maybe_corrupt(
                make_period(pick_person_id()),
                (None, *make_interval(1)),
                (3, date(2019, 5, 1), date(2020, 1, 1)),
            ),
            datetime(2024, 1, rng.randrange(1, 4), tzinfo=timezone.utc),
            datetime(2024, 2, rng.randrange(1, 28), tzinfo=timezone.utc),
        )
        for _ in range(2 * num_people)
    ]
    # Delete every period that starts in 1970 so that the year drops out of the report.
    latest_ts = datetime(2024, 3, 1, tzinfo=timezone.utc)
    changes += [
        ("D", row[0], None, None, None, latest_ts, latest_ts)
        for row in periods
        if row[2] == date(1970, 1, 1)
    ]
    changes += [
        ("D", row[1], None, None, None, latest_ts, latest_ts)
        for row in changes
        if row[3] == date(1970, 1, 1)
    ]
    parent_edges = [
        (101, 201),
        (102, 201),
        (103, 201),
        (101, 202),
        (102, 202),
        (104, 202),
        (105, 101),
        (2**40, 202),
    ]
    parent_edges += [
        (201, 301),
        (202, 301),
        (301, 302),
        (302, 303),
        (303, 301),
        (106, 106),
        (303, 304),
        (304, 305),
    ]
    replacement_edges = [(101, 110), (101, 111), (110, 112), (112, 113)]
    replacement_edges += [(102, 102), (103, 120), (120, 121), (121, 120), (0, 5)]
    return {
        "person": [
            (
                person_id,
                rng.choice(gender_ids),
                maybe_corrupt(rng.choice([1950, 1951, 1980]), None, 1900, 2015, 2030),
                maybe_corrupt(rng.randrange(4), None),
            )
            for person_id in range(1, num_people + 1)
        ],
        "observation_period": periods,
        "drug_era": with_duplicates(with_row_ids(with_duplicates(eras))),
        "cohort": with_duplicates(
            episodes + [(9, 3, None, None, make_load_timestamp(3))]
        ),
        "cohort_upload": with_row_ids(
            [
                ("a.csv", line_no, make_upload_line(pick_person_id()))
                for line_no in range(1, num_people)
            ]
        ),
        "observation_period_change": with_duplicates(with_row_ids(changes)),
        "concept": [
            (1, "MALE"),
            (2, "FEMALE"),
            (3, "FEMALE"),
            (4, None),
            (0, "Not mapped"),
        ]
        + [
            (101, 'a, "b"'),
            (102, " padded "),
            (103, "two\nlines é\\"),
            (104, None),
            (105, ""),
            (2**40, "0"),
        ]
        + [(201, "class"), (301, "class"), (303, None), (305, "top")],
        "concept_relationship": with_duplicates(
            [(*edge, "Is a") for edge in parent_edges]
            + [(*edge, "Replaced by") for edge in replacement_edges]
            + [
                (106, 201, "Is a", "D"),
                (104, 101, "Replaced by", "D"),
                (201, 106, "Subsumes"),
            ]
        ),
        "cdm_source": [("Tangled Fund's Claims",)],
    }

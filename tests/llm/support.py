"""Synthetic documents and helpers for the text operator tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.llm.jobs import load_reference_sql

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "row key size count position lot units node root group payload tokens score shard slot offset ids secrets "
    "fingerprint failures sketch prediction clean host verdict label weight sequence_id Lang_Pred"
).split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


# Null, empty and blank texts, duplicate rows, a null id, mixed Unicode scripts and whitespace, and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "Twice the same row, word for word."),
    (4, "Twice the same row, word for word."),
    (None, "A row without an id"),
    (-5, "naïve café  \u3000 it's 12,5 € — 漢字かな 😀👩\u200d👧 é \x00 İ ſ\n\n  end "),
    (2**62, "12345 !!! ..."),
    (7, "x"),
    (8, make_random_text(0, 40_000)),
]
_TOKENIZER_EDGE_CASES = [
    *"ab Z'sltd.,1!%(İЖǅª",
    *"  \n\n\t\r\x0b\x1c\x85\xa0  \u3000\u200b\u0301éß漢😀",
    "'ll",
    "<|endoftext|>",
]


def make_edge_case_texts(count: int) -> list[str]:
    """Generate random strings of characters that exercise a tokenizer's split rules."""
    return [
        "".join(random.Random(seed).choices(_TOKENIZER_EDGE_CASES, k=seed % 40))
        for seed in range(count)
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def assert_columns_preserved(result: DataFrame, *replaced: str) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged, except those in ``replaced``."""
    table = result.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    for name in [*CONFLICTING_COLUMNS, "odd.name"]:
        assert name.lower() in replaced or set(table[name].to_pylist()) == {"mine"}


class Corpus:
    """A directory of synthetic Parquet tables, exposed as DuckDB views."""

    def __init__(self, folder: str | Path):
        self.folder = str(folder)
        self.connection = duckdb.connect()
        for table in ("documents", "labels", "pages"):
            if (path := Path(folder) / f"{table}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                self.connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )

    @classmethod
    def written(cls, folder: Path, **tables: DataFrame) -> "Corpus":
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return cls(folder)

    def rows(self, query: str) -> list[tuple]:
        return self.connection.sql(query).fetchall()

    def stated(self, name: str) -> pa.Table:
        """Run the named reference SQL query and return its result."""
        return self.connection.sql(load_reference_sql(name)).to_arrow_table()

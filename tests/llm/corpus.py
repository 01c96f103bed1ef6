"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

from fleetledger.llm.tables import SCHEMAS
from tests.support import arrow_table, create_df

DOC_SCHEMA = {"doc_id": "bigint", "text": "string"}
SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ra", "té", "vo", "zu", "bi", "ño", "pe"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\x00",
    "😀 😀",
    "a" * 30_000,
    "ab cd " * 20_000,
    "one",
]


def create_docs_df(spark, texts):
    """Create a documents DataFrame from (id, text) pairs or from texts, numbered from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_df(spark, DOC_SCHEMA, rows)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with random words deleted or replaced by one or two new words."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + 1] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def sample_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_tables(data_dir, **rows_by_table):
    """Write every table as Parquet, empty unless rows are given, and return the directory path."""
    for table, schema in SCHEMAS.items():
        columns = dict(column.split() for column in schema.split(","))
        pq.write_table(
            arrow_table(columns, rows_by_table.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def plain_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )

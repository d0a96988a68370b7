"""Helpers for building small test corpora. All text in this module is synthetic."""

import random

import pyarrow.parquet as pq

from tests.support.frames import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names used internally by the operators that may collide with input columns.
CONFLICTING_COLUMNS = "version row words score label fingerprint gaps redacted repeat subwords ids".split()


def generate_text(seed, num_words=60):
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ba ko ri mu te sa lo vi ne du".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 12 == 11) for index, word in enumerate(words))


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def make_edge_case_rows(passage):
    """Return null and duplicate IDs, duplicate rows, and null, empty, blank, long and Unicode texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, passage),
        (4, passage),
        (4, generate_text("another text under the same id")),
        (None, passage),
        (None, None),
        (5, f"{generate_text('long', 20_000)}\n{passage}"),
        (6, "﻿İß😀 \x00 é  <|endoftext|> 漢字\x1c\x85"),
        (-7, "x" * 30_000),
    ]


def create_df_with_conflicting_columns(spark, rows):
    schema = ", ".join(
        [
            DOCUMENTS_SCHEMA,
            *(f"{name} string" for name in CONFLICTING_COLUMNS),
            "`a.b` string",
        ]
    )
    return create_df(
        spark, schema, [(*row, *CONFLICTING_COLUMNS, "dotted") for row in rows]
    )


def write_corpus(folder, **tables):
    """Write each `name=(schema, rows)` argument as a Parquet table and return the folder path."""
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def read_sample_table(samples, name, scale="sf0.01"):
    return pq.read_table(samples / scale / f"{name}.parquet").to_pylist()

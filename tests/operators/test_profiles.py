import math
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq

from balcao.operators.profiles import profile_columns
from balcao.quality.audits import raw_column_profile
from tests.support.frames import collect_multiset, create_df, collect_by_key

SCHEMA = "`a.b` string, x double, n bigint, at timestamp, tags array<int>"
NOON = datetime(2026, 1, 1, 12)


def test_profile_computes_type_specific_statistics(spark):
    columns = [
        [" É", "é", "e", "", "", "e", None],
        [0.0, -0.0, math.nan, -math.nan, math.inf, 2.5, None],
        [2**60, 2**60 + 1, *[None] * 5],
        [NOON.replace(tzinfo=UTC)] * 7,
        [[1], [1], [None], [], *[None] * 3],
    ]
    profile_df = profile_columns(create_df(spark, SCHEMA, zip(*columns)))
    assert collect_by_key(profile_df, *profile_df.columns) == {
        "a.b": (7, 1, 4, 2, "", 3, None, None, None, None, None),
        "x": (7, 1, 4, 2, None, None, 3, 0.0, 2.5, None, None),
        "n": (7, 5, 2, 1, None, None, 0, 2.0**60, 2.0**60, None, None),
        "at": (7, 0, 1, 7, None, None, None, None, None, NOON, NOON),
        "tags": (7, 3, 3, 2, *[None] * 7),
    }


def test_profile_includes_columns_of_empty_table(spark):
    profile_df = profile_columns(create_df(spark, "t string, x double", []))
    assert collect_by_key(profile_df, *profile_df.columns[:8]) == {
        "t": (0, 0, 0, 0, None, 0, None),
        "x": (0, 0, 0, 0, None, None, 0),
    }


def test_export_profile_matches_python_counts(spark, samples):
    expected = Counter()
    for table_name in ("vendas", "produtos", "clientes", "preco_competidores"):
        table = pq.read_table(samples / "sf0.001" / f"{table_name}.parquet")
        for column, values in table.to_pydict().items():
            counts = Counter("NaN" if v != v else v for v in values if v is not None)
            stats = len(values), values.count(None), len(counts), max(counts.values())
            expected[table_name, column, *stats] = 1
    profile_df = raw_column_profile(spark, str(samples / "sf0.001"))
    assert collect_multiset(profile_df, *profile_df.columns[:6]) == expected

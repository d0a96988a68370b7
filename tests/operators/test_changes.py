from collections import Counter

from balcao.operators.changes import (
    add_to_totals,
    get_newer_versions,
    build_upsert_changes,
)
from tests.support.frames import collect_multiset, create_df


def test_upsert_emits_changes_only_for_new_keys_and_newer_versions(spark):
    schema = "key string, time int"
    stored_df = create_df(
        spark, schema, [("newer", 1), ("older", 5), ("same", 3), ("undated", None)]
    )
    incoming = [
        ("newer", 2),
        ("newer", 3),
        ("older", 4),
        ("same", 3),
        ("undated", 0),
        ("new", 1),
    ]
    changes_df = build_upsert_changes(
        get_newer_versions(
            stored_df, create_df(spark, schema, incoming), ["key"], ["time"]
        )
    )
    retractions = [("newer", 1, -1), ("undated", None, -1)]
    insertions = [("newer", 3, 1), ("undated", 0, 1), ("new", 1, 1)]
    assert collect_multiset(changes_df) == Counter(retractions + insertions)


def test_deltas_update_insert_and_delete_totals(spark):
    schema = "key string, rows bigint, value bigint"
    stored_df = create_df(
        spark, schema, [("grows", 1, 10), ("vanishes", 2, 20), ("rests", 3, 30)]
    )
    deltas_df = create_df(
        spark, schema, [("grows", 1, 5), ("vanishes", -2, -20), ("appears", 1, 7)]
    )
    retractions = [("grows", 1, 10, -1), ("vanishes", 2, 20, -1)]
    insertions = [("grows", 2, 15, 1), ("appears", 1, 7, 1)]
    assert collect_multiset(
        add_to_totals(stored_df, deltas_df, ["key"], "rows")
    ) == Counter(retractions + insertions)

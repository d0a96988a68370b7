from collections import Counter

import pytest

from balcao import Warehouse
from balcao.operators.changes import build_replace_changes
from balcao.sources.warehouse import MissingTableError
from tests.support.frames import collect_multiset, create_df, collect_by_key


@pytest.fixture
def table(warehouse):
    return warehouse["live.stock"]


@pytest.fixture
def stock(spark):
    return lambda **units: create_df(spark, "key string, units int", units.items())


def read_units_by_key(table):
    return collect_by_key(table.read(), "key", "units")


def test_reading_unpublished_table_raises(table, stock):
    table.stage(stock(a=1))
    with pytest.raises(MissingTableError, match="live.stock"):
        table.read()


def test_reads_have_snapshot_isolation(table, stock):
    snapshot_df = table.replace(stock(a=1)).read()
    staged_version = table.stage(stock(b=2))
    assert read_units_by_key(table) == {"a": 1}
    table.publish(staged_version)
    assert read_units_by_key(table) == {"b": 2}
    assert collect_by_key(snapshot_df, "key", "units") == {"a": 1}


def test_failed_write_leaves_table_unchanged(spark, table, stock):
    table.replace(stock(a=1))
    failing_df = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('disk full')) AS units"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert read_units_by_key(table) == {"a": 1}


def test_rejects_conflicting_publish(table, stock):
    first_version = table.stage(stock(a=1))
    second_version = table.stage(stock(b=2))
    table.publish(first_version)
    with pytest.raises(FileExistsError):
        table.publish(second_version)
    assert read_units_by_key(table) == {"a": 1}


def test_environments_are_isolated(spark, warehouse, table, stock):
    table.replace(stock(a=1))
    assert Warehouse(spark, warehouse.root, "prod")[table.name].current() is None
    with pytest.raises(ValueError, match="plain name"):
        Warehouse(spark, warehouse.root, "prod/../dev")


@pytest.mark.parametrize("name", ["stock", "live.a.b", "live/../x.y"])
def test_rejects_malformed_table_names_and_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse[name]


def test_append_preserves_duplicates(table, stock):
    table.append(stock(a=1))
    table.append(stock(a=1, b=2))
    assert collect_multiset(table.read()) == Counter([("a", 1), ("a", 1), ("b", 2)])


def test_rejects_append_to_keyed_table_and_changes_to_unkeyed_table(warehouse, stock):
    with pytest.raises(ValueError, match="cannot be appended"):
        warehouse["live.keyed"].replace(stock(a=1), key=["key"]).append(stock(b=2))
    with pytest.raises(ValueError, match="no key"):
        warehouse["live.plain"].replace(stock(a=1)).apply(
            build_replace_changes(stock(), stock(b=2))
        )


def test_change_sets_upsert_and_delete_without_rewriting_table(table, stock):
    initial_version = table.replace(stock(a=1, b=2, c=3), key=["key"]).require()
    table.apply(build_replace_changes(stock(a=1, b=2), stock(a=9, d=4)))
    latest_version = table.apply(
        build_replace_changes(stock(a=9, d=4), stock(a=5, b=7))
    )
    assert read_units_by_key(table) == {"a": 5, "b": 7, "c": 3}
    assert latest_version.folders == initial_version.folders


def test_latest_changes_returns_most_recent_change_sets(table, stock):
    table.replace(stock(a=0, b=0), key=["key"])
    for units in range(3):
        latest_version = table.apply(
            build_replace_changes(stock(a=units), stock(a=units + 1))
        )
    changes = collect_multiset(
        table.latest_changes(latest_version, 2), "units", "_sinal"
    )
    assert changes == Counter([(1, -1), (2, 1), (2, -1), (3, 1)])

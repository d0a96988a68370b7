"""With broadcast joins disabled, incremental updates may shuffle changed rows but never a full table."""

import re

import pytest

from balcao import Tables, Warehouse
from balcao.scratch import materialize
from balcao.sources.layouts import Layout
from balcao.sources.warehouse import Table
from balcao.streaming.landing import LandingZone
from balcao.streaming.price_position import follow_price_position
from tests.support.frames import get_physical_plan
from tests.support.shop import quote, sale, write_export_file


@pytest.fixture
def warehouse(spark_at_scale, tmp_path):
    return Warehouse(spark_at_scale, str(tmp_path / "warehouse"))


@pytest.fixture
def tables(spark_at_scale, exports):
    return Tables.from_exports(spark_at_scale, exports())


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table write and materialized intermediate result.

    The incremental change set is materialized first so its scan is not mistaken for a table scan.
    """
    plans = []
    write = Layout.write
    latest_changes = Table.latest_changes

    def spy_write(layout, df, folder):
        plans.append(get_physical_plan(df))
        write(layout, df, folder)

    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(Layout, "write", spy_write)
    monkeypatch.setattr(
        "balcao.streaming.customer_segments.materialize", spy_materialize
    )
    monkeypatch.setattr(
        Table, "latest_changes", lambda *args: materialize(latest_changes(*args))
    )
    return plans


def assert_bucketed_tables_not_shuffled(plans):
    """Assert that no shuffle occurs between a bucketed table scan and its nearest ancestor join."""
    scan_count = 0
    for plan in plans:
        ancestors = []
        for line in plan.splitlines():
            depth = re.match(r"[ :+-]*", line).end()
            ancestors = [(level, node) for level, node in ancestors if level < depth]
            if "FileScan parquet spark_catalog" in line:
                scan_count += 1
                nearest = next(
                    n
                    for _, n in reversed(ancestors)
                    if re.match(r"\w*Join|Exchange", n)
                )
                assert "Bucketed: true" in line and "Join" in nearest, plan
            ancestors.append((depth, line[depth:]))
    assert scan_count


def test_stored_quotes_are_not_shuffled(
    warehouse, tables, written_plans, tmp_path_factory
):
    landing = LandingZone(str(tmp_path_factory.mktemp("landing")))
    for batch_id in range(4):
        if batch_id == 1:
            written_plans.clear()
        rows = [quote("p1", None, 90 + batch_id)]
        write_export_file(f"{landing.folder}/{batch_id}", "preco_competidores", rows)
        follow_price_position(warehouse, landing, tables)
    assert_bucketed_tables_not_shuffled(written_plans)

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from balcao import Period
from balcao.operators import checks
from balcao.operators.checks import Metric, run_checks
from tests.support.frames import create_df, collect_by_key, get_physical_plan

SCHEMA = "id int, kind string, day date, value int"
FIRST, LAST = date(2026, 1, 1), date(2026, 1, 3)
VALID_ROWS = [(1, "a", FIRST, 1), (2, "b", LAST, 2), (3, "a", LAST, 3)]


def problems(spark, rows, other_rows):
    total = F.sum("value")
    suite = {
        "spans": checks.spans("t", "day", Period(FIRST, LAST)),
        "unique": checks.expect_unique("t", ["id"]),
        "filled": checks.expect_not_null("t", "kind", "value"),
        "domain": checks.expect_in_domain("t", "kind", ["a", "b"]),
        "rate": checks.expect_rate_below(
            "t", "are b", col("kind") == "b", Decimal("0.4")
        ),
        "sums": checks.expect_equal_sums(
            "sums", Metric("t", total), Metric("other", total)
        ),
        "counts": checks.expect_same_row_count("t", "other"),
    }
    tables = {
        "t": create_df(spark, SCHEMA, rows),
        "other": create_df(spark, SCHEMA, other_rows),
    }
    failed_df = run_checks(dict(enumerate(suite.values())), tables).filter(
        "status = 'FALHOU'"
    )
    return {
        list(suite)[check_id]: count
        for check_id, count in collect_by_key(failed_df, "teste", "problemas").items()
    }


def test_valid_tables_pass_all_checks(spark):
    assert problems(spark, VALID_ROWS, VALID_ROWS) == {}


def test_each_check_reports_its_violation_count(spark):
    rows = [(1, "b", FIRST, 1), (1, "b", FIRST, 1), (1, "c", FIRST, None)]
    rows += [(None, None, FIRST, 1), (None, "a", FIRST, 1)]
    expected = {"spans": 1, "unique": 3, "filled": 2, "domain": 2, "rate": 1, "sums": 1}
    assert problems(spark, rows, VALID_ROWS) == expected | {"counts": 2}


def test_empty_tables_fail_only_date_range_and_rate_checks(spark):
    assert problems(spark, [], []) == {"spans": 1, "rate": 1}


def test_checks_on_one_table_share_a_scan(spark):
    suite = {
        1: checks.expect_not_null("t", "kind"),
        2: checks.expect_in_domain("t", "kind", ["a"]),
    }
    assert (
        get_physical_plan(
            run_checks(suite, {"t": create_df(spark, SCHEMA, VALID_ROWS)})
        ).count("Scan")
        == 1
    )

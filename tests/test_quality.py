"""Tests for data quality checks, severity levels and quarantine handling."""

import pytest
from barmart.quality.checks import (
    WARN,
    AcceptedRange,
    AcceptedValues,
    ChecksFailedError,
    NotNull,
    Relationships,
    Unique,
    run_checks,
)
from barmart.quality.declared import SOURCE_CHECKS
from barmart.quality.plausibility import find_anomalous_bars
from barmart.quality.quarantine import clean_sources, quarantine_bars
from barmart.sources.catalog import Sources
from tests.support import make_flat_bars, make_df, collect_sorted_rows


@pytest.fixture
def tables(spark):
    return {
        "child": make_df(
            spark, "v int", [(value,) for value in (None, None, -1, 0, 5, 5, 5)]
        ),
        "parent": make_df(spark, "id int", [(0,), (0,), (None,)]),
    }


@pytest.fixture
def broken_warehouse(spark):
    fact_rows = [
        (1, "A", 1, "A"),
        (1, "B", 2, None),
        (None, "B", None, "B"),
        (2, None, 1, None),
    ]
    return {
        "dim_symbol": make_df(spark, "symbol string", [("A",), ("A",), (None,)]),
        "dim_date": make_df(spark, "date_key int", [(1,)]),
        "dim_company_profile": make_df(spark, "company_id string", [("A",), ("A",)]),
        "fact_stock_history": make_df(
            spark,
            "fact_id long, symbol string, date_key int, company_id string",
            fact_rows,
        ),
    }


@pytest.mark.parametrize(
    ("check", "failures", "failing"),
    [
        (NotNull("child", "v"), 2, [None, None]),
        (AcceptedRange("child", "v", 0), 1, [-1]),
        (AcceptedRange("child", "v", 0, inclusive=False), 2, [-1, 0]),
        (Unique("child", "v"), 1, [5]),
        (AcceptedValues("child", "v", (0, 1)), 2, [-1, 5]),
        (Relationships("child", "v", "parent", "id"), 4, [-1, 5]),
    ],
)
def test_each_check_reports_failure_count_and_failing_values(
    tables, check, failures, failing
):
    [result] = run_checks([check], tables)
    assert (result.check_name, result.failures, result.passed) == (
        check.kind,
        failures,
        False,
    )
    assert collect_sorted_rows(check.failing(tables), "v") == [
        (value,) for value in failing
    ]


def test_strict_mode_fails_on_errors_but_not_on_warnings(tables):
    warning_check = NotNull("child", "v", severity=WARN)
    error_check = Unique("child", "v")
    assert len(run_checks([warning_check], tables, strict=True)) == 1
    with pytest.raises(
        ChecksFailedError, match=r"^failed checks: child.v unique \(1\)$"
    ):
        run_checks([warning_check, error_check], tables, strict=True)


def test_union_of_clean_and_quarantined_bars_equals_input(
    spark, warehouse, awkward_dir
):
    sources = Sources.in_folder(spark, awkward_dir)
    clean_df, quarantined_df = quarantine_bars(sources, warehouse)
    assert collect_sorted_rows(
        clean_df.union(quarantined_df.drop("reasons"))
    ) == collect_sorted_rows(sources["stock_history"])


def test_cleaned_sources_pass_every_check(spark, sample_dir):
    cleaned_tables = clean_sources(Sources.in_folder(spark, sample_dir)).vendor_tables()
    run_checks(SOURCE_CHECKS, cleaned_tables, strict=True)
    assert not cleaned_tables["stock_history"].isEmpty()


def test_spike_and_stale_price_detection_skips_bars_without_positive_close(spark):
    closes = [2, 2, None, 2, 0, 2, 2, 11, -1, 2, 2, 2, 2, 10, 2]
    flagged_df = find_anomalous_bars(
        make_df(spark, "stock_history", make_flat_bars("A", closes))
    )
    flagged_days = collect_sorted_rows(
        flagged_df.selectExpr("day(date)", "is_spike", "is_stale")
    )
    assert flagged_days == [
        *((day, False, True) for day in (1, 2, 4, 6, 7)),
        (8, True, False),
    ]

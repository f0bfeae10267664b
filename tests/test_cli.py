"""Tests for the command-line interface."""

import inspect
from datetime import date, datetime

import pytest
from rxledger.cli import PLANS, build_parser, main
from tests.support import collect_rows


def test_every_plan_is_listed_in_help_and_has_a_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and plan.__doc__ for name, plan in PLANS.items())


def test_today_defaults_to_current_date_and_period_accepts_dates_or_timestamps():
    period_args = ["--start", "2025-01-01", "--end", "2025-01-31 23:59:59"]
    options = build_parser().parse_args(
        ["export_reports", "in", "--out-dir", "out", *period_args]
    )
    assert (options.start, options.end) == (
        date(2025, 1, 1),
        datetime(2025, 1, 31, 23, 59, 59),
    )
    assert abs(options.today - date.today()).days <= 1


def test_no_plan_has_a_hardcoded_default_date():
    parameters = (
        p
        for plan in PLANS.values()
        for p in inspect.signature(plan).parameters.values()
    )
    assert not any(isinstance(parameter.default, date) for parameter in parameters)


def test_result_is_printed_or_saved(spark, messy_folder, tmp_path, capsys):
    command = ["top_medicines_by_quantity", messy_folder, "--count", "2"]
    main(command)
    assert "total_qty_sold" in capsys.readouterr().out
    main([*command, "--save", str(tmp_path / "top"), "--format", "parquet"])
    assert len(collect_rows(spark.read.parquet(str(tmp_path / "top")))) == 2


def test_invalid_input_exits_with_error_and_writes_nothing(
    spark, messy_folder, tmp_path, capsys
):
    reversed_period_args = [
        "--start",
        "2025-02-01",
        "--end",
        "2025-01-01",
        "--out-dir",
        str(tmp_path),
    ]
    invalid_commands = {
        "after it ends": ["export_reports", messy_folder, *reversed_period_args],
        "is missing from": ["monthly_revenue", str(tmp_path)],
    }
    for message, command in invalid_commands.items():
        with pytest.raises(SystemExit, match="2"):
            main(command)
        assert message in capsys.readouterr().err
    assert not list(tmp_path.iterdir())

"""Tests that the CLI maps command-line options to job arguments."""

import inspect
from datetime import date
from decimal import Decimal

import pytest

from cardfolio.cli import main
from cardfolio.jobs import JOBS
from cardfolio.plans.offer.cannibalization import cannibalization_sensitivity
from cardfolio.plans.portfolio import Assumptions
from tests.support import collect_sorted_rows


def test_passes_options_to_job_and_saves_result(spark, medium, tmp_path):
    options = "--rate-pcts 2 7 --top-pcts 25 --categories travel --as-of 2025-06-30 --rate-pct 1.5"
    main(
        [
            "cannibalization_sensitivity",
            "--source",
            medium,
            "--save",
            str(tmp_path / "result"),
            *options.split(),
        ]
    )
    assumptions = Assumptions(
        rate_pct=Decimal("1.5"), categories=("travel",), as_of=date(2025, 6, 30)
    )
    expected_df = cannibalization_sensitivity(spark, medium, [2, 7], [25], assumptions)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result"))
    ) == collect_sorted_rows(expected_df)


def test_prints_result_by_default(spark, medium, capsys):
    main(["table_row_counts", "--source", medium])
    assert "|fact_transactions|13000" in capsys.readouterr().out


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and inspect.getdoc(job) for name, job in JOBS.items())

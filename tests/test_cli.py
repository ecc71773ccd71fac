"""Tests for the command-line interface."""

from datetime import date

import pytest

from careloom.cli import main
from careloom.plans.directory import get_all_jobs
from tests.helpers import collect_sorted_rows


def test_list_describes_every_job(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}(" in listing for name in get_all_jobs())


def test_run_parses_parameters_by_type(spark, data, workspace, tmp_path):
    data.put(
        cust_service_data=[{"interaction_id": 1, "name": "7", "issue_description": "x"}]
    )

    def run_job(job, *options):
        main(
            [
                "run",
                job,
                "--data-dir",
                data.dir,
                "--result",
                f"{tmp_path}/{job}",
                *options,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{job}")

    assert collect_sorted_rows(
        run_job("order_history", "--set", "today=2025-01-02"), "todays_date"
    ) == [(date(2025, 1, 2),)]
    assert run_job("customer_interactions", "--set", "user_name=7").count() == 1
    backend = "backend=@careloom.operators.models.stand_ins:ECHO"
    inference_df = run_job(
        "batch_inference",
        "--set",
        backend,
        "--set",
        "runs=1",
        "--output-dir",
        workspace.root,
    )
    assert collect_sorted_rows(inference_df, "response") == [("Summarize: x",)]


@pytest.mark.parametrize(
    ("setting", "message"),
    [("colour=red", "does not take colour"), ("today=soon", "cannot be read")],
)
def test_invalid_parameters_are_rejected_before_spark_starts(capsys, setting, message):
    with pytest.raises(SystemExit):
        main(["run", "order_history", "--data-dir", "unused", "--set", setting])
    assert message in capsys.readouterr().err

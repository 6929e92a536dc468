"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from sparkscore.cli import build_parser, jobs, main


def test_every_job_has_help(capsys):
    parser = build_parser()
    for job_name in jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0 and job_name in capsys.readouterr().out


def test_save_option_writes_result_to_parquet(spark, awkward, tmp_path):
    main(
        [
            "list_recent_runs",
            awkward,
            "--experiment",
            "main",
            "--top",
            "3",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert sorted(pq.read_table(tmp_path / "result")["place"].to_pylist()) == [1, 2, 3]


def test_unknown_experiment_exits_with_error_message(spark, awkward, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["list_recent_runs", awkward, "--experiment", "mian"])
    assert (
        exc_info.value.code == 1
        and "no active experiment named 'mian'" in capsys.readouterr().err
    )

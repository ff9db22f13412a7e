from __future__ import annotations

import pytest

from wattshape import cli
from wattshape.sources.tables import load_table


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert "--save-as" in capsys.readouterr().out


def test_cli_runs_jobs_and_saves_and_prints_results(spark, small, out, capsys):
    options = [
        "--out-dir",
        out,
        "--columns",
        '["num_fridges"]',
        "--save-as",
        f"{out}/r.parquet",
    ]
    cli.main(["fill-with-zero", small, *options])
    cli.main(["list-datasets", out])
    assert "appliances_cleaned" in capsys.readouterr().out
    assert load_table(spark, out, "r").columns == ["user_id", "num_fridges"]

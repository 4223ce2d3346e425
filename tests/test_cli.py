import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beatbook import cli
from tests.builders import INCIDENT_HEADER, to_csv_line, make_incident


def test_every_job_has_help(capsys):
    jobs = cli.discover_jobs()
    parser = cli.build_parser(jobs)
    assert "top_months_per_year" in parser.format_help()
    for name in jobs:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_readme_lists_only_existing_jobs():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    rows = [
        line
        for line in readme.splitlines()
        if line.startswith("|") and "](beatbook/" in line
    ]
    documented_jobs = {
        name for row in rows for name in re.findall(r"`(\w+)`", row.split("|")[3])
    }
    assert documented_jobs and documented_jobs <= cli.discover_jobs().keys()


def test_job_accepts_parameters_and_writes_output(spark, awkward, tmp_path):
    cli.main(
        [
            "top_months_per_year",
            "--data",
            awkward,
            "--n",
            "1",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert set(pq.read_table(tmp_path / "out")["ranking"].to_pylist()) == {1}


def test_sql_queries_table_specified_by_path(spark, tmp_path, capsys):
    (tmp_path / "old.txt").write_text(
        f"{INCIDENT_HEADER}\n{to_csv_line(make_incident(4321))}"
    )
    query = "SELECT dr_no + 1 FROM {incidents_old}"
    table_args = ["--table", "incidents_old", f"csv={tmp_path}"]
    cli.main(["query_tables", *table_args, "--statement", query])
    assert "4322" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options", [[], ["--table", "nothing", "x"], ["--data", "x", "--method", "quick"]]
)
def test_rejects_invalid_arguments(options):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["gun_distance_by_division", *options])

import pytest

from statmill.cli import build_parser, run
from tests.builders import as_multiset, snapshot


def test_keyword_parameters_become_typed_options():
    command = "change_summary data --suffixes .csv .txt --no-with-names"
    args = build_parser().parse_args(command.split())
    assert (args.suffixes, args.with_names) == ([".csv", ".txt"], False)


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["collect_files", "data"])
    assert "--contact" in capsys.readouterr().err


def test_writes_result_to_output_path(spark, inputs, target):
    inputs.add(snapshot_files=[snapshot("s", {2001: 5, 2002: 9})])
    command = f"population_stats {inputs.dir} --start-year 2002 --output {target}"
    assert run(spark, build_parser().parse_args(command.split())) == 0
    assert as_multiset(spark.read.parquet(target)) == as_multiset([(9.0, None)])


def test_missing_input_logs_error_and_returns_nonzero(spark, inputs, caplog):
    assert run(spark, build_parser().parse_args(["yearly_sums", inputs.dir])) == 1
    assert "observations is missing" in caplog.text

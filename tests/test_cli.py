from datetime import date

import pytest

from stallbook import cli
from stallbook.operators.rfm import rfm_scores
from stallbook.plans.catalog import sql_query
from stallbook.registry import get_all_commands
from tests.compare import read_stored_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_command_is_listed_and_described(capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    for name in get_all_commands():
        assert f"  {name} " in listing
        assert cli.main(["describe", name]) == 0
    assert "as_of: default 2018-10-17" in capsys.readouterr().out


def test_run_prints_and_saves_result(market, output, capsys):
    market.order("a", state="AA")
    market.order("b", state="BB")
    arguments = [
        "run",
        "top_states",
        market.write(),
        "top=1",
        "--save",
        f"{output}/top.parquet",
    ]

    assert cli.main(arguments) == 0

    assert "|AA " in capsys.readouterr().out
    assert read_stored_rows(output, "top") == [("AA", 1, 1, 11, 11)]


def test_save_does_not_overwrite_existing_folder(market):
    market.order("a")
    folder = market.write()
    assert cli.main(["run", "payment_mix", folder, "--save", folder]) == 1
    assert len(read_stored_rows(folder, "order_headers")) == 1


def test_options_are_cast_to_parameter_types():
    options = cli.parse_options(rfm_scores, ["as_of=2020-02-29", "high_is_best=False"])
    assert options == {"as_of": date(2020, 2, 29), "high_is_best": False}
    assert cli.parse_options(sql_query, ["statement=SELECT 1=1"]) == {
        "statement": "SELECT 1=1"
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "nothing", "data"], "no query or job 'nothing'"),
        (["run", "top_states", "data", "bottom=3"], "bottom"),
        (["run", "top_states", "data", "3"], "OPTION=VALUE"),
        (["run", "load_dataset", "data"], "output=FOLDER"),
    ],
)
def test_invalid_arguments_fail_fast_with_usage_error(capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


def test_failed_report_returns_nonzero_exit_code(tmp_path, output):
    assert (
        cli.main(["run", "export_reports_short", str(tmp_path), f"output={output}"])
        == 1
    )


def test_missing_table_is_reported_without_traceback(tmp_path, capsys):
    assert cli.main(["run", "payment_mix", str(tmp_path)]) == 1
    assert "order_payments.parquet" in capsys.readouterr().err

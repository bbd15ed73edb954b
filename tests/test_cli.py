import pytest

from planledger.cli import main
from planledger.model import REQUIRED_HEADERS
from planledger.operators.live import live_values
from planledger.plans.directory import discover_jobs
from planledger.sources.store import open_tables
from tests.support.shop import BASE_TABLES
from tests.support.tables import to_multiset, write_tables


def test_csv_submit_deploy_and_rollback_end_to_end(spark, tmp_path, capsys):
    store_dir = str(tmp_path / "store")

    def run_cli(command, *args):
        return main([command, store_dir, *map(str, args), "--user", "ana"], spark)

    def submit_sheet(plan_name):
        row = f"x,Plan Treatment,Acme,{plan_name},,00421,,,,,50,,,Static,update,T-1,"
        path = tmp_path / f"{plan_name}.csv"
        path.write_text(f"Extra.1,{','.join(REQUIRED_HEADERS).upper()}\n{row}\n")
        assert run_cli("submit", path, "--ticket", "T-1") == 0

    assert run_cli("init", write_tables(tmp_path / "tables", **BASE_TABLES)) == 0
    submit_sheet("Gold")
    submit_sheet("Platinum")
    assert run_cli("validate", "--sheets", 2) == 1
    assert run_cli("build", "--sheets", 1) == 0
    assert "Build 1" in capsys.readouterr().out

    assert run_cli("deploy") == 0
    amounts_df = open_tables(spark, store_dir).incentive_amounts
    inserted_rows = to_multiset(
        amounts_df, "tier_id", "amount", "added_by", "modified_reason"
    )
    assert inserted_rows == {(71, 50, "ana", "T-1"): 1}
    assert run_cli("run", "drift_guard", "--output", tmp_path / "report") == 0
    assert spark.read.parquet(str(tmp_path / "report")).first().may_roll_back_strict

    assert run_cli("rollback", "--builds", 1, "--guard", "strict") == 0
    assert live_values(open_tables(spark, store_dir)).isEmpty()


def test_missing_table_exits_with_usage_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["deploy", str(tmp_path)], spark)
    assert "has no table builds" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())

import pytest

from lotstar.cli import STREAM_JOBS, main
from lotstar.schema import FACTS, RAW_EXTRACT
from tests.company import COMPANY_TABLES
from tests.rows import raw_row
from tests.support import write_tables


@pytest.fixture
def run(warehouse, capsys):
    def run_command(command, *args):
        main([command, warehouse.folder.path, *args])
        return capsys.readouterr().out.strip()

    return run_command


def test_end_to_end_from_generated_extract_to_published_report(
    run, warehouse, tmp_path
):
    tables_path = write_tables(tmp_path, COMPANY_TABLES)
    extract_path = run(
        "generate", tables_path, "--first-day", "2024-01-30", "--last-day", "2024-01-31"
    )
    assert "dw_fact: 96 rows written" in run("refresh", extract_path, "--strict")
    run(
        "generate",
        tables_path,
        "--first-day",
        "2024-02-01",
        "--last-day",
        "2024-02-01",
        "--to",
        str(tmp_path / "more"),
    )
    assert "dw_fact: 48 rows written" in run("deliver", str(tmp_path / "more"))
    run("query", "plant_month_scorecard", "--into", warehouse.folder.path)
    assert "6 of 144" in run(
        "sql", "SELECT count(*) || ' of ' || sum(facts) FROM plant_month_scorecard"
    )
    assert run("export") == warehouse.current().artifacts["extract_csv"]


def test_adopted_star_schema_accepts_loads_and_backfills(run, warehouse, small_folder):
    run("adopt", small_folder)
    fact_counts = [warehouse.read(FACTS).count()]
    run(
        "load",
        f"{small_folder}/batch_data_raw.parquet",
        "--rules",
        f"{small_folder}/name_rules.parquet",
    )
    fact_counts.append(warehouse.read(FACTS).count())
    run("backfill", f"{small_folder}/fact_backfill.parquet")
    assert 0 < fact_counts[0] < fact_counts[1] < warehouse.read(FACTS).count()


def test_all_streaming_jobs_run_sequentially_on_one_warehouse(
    run, warehouse, tmp_path_factory
):
    inbox = write_tables(tmp_path_factory.mktemp("inbox"), {RAW_EXTRACT: [raw_row()]})
    run("backlog", inbox)
    for job in STREAM_JOBS:
        run("stream", inbox, job)
    assert sum(name.endswith(" batch 0") for name in warehouse.current().loads) == len(
        STREAM_JOBS
    )
    assert warehouse.read(FACTS).count() == 1

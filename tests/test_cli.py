"""End-to-end CLI tests, from input extracts to published reports."""

import shutil

import pytest

from leadflume.cli import main
from leadflume.plans.snapshot import read_snapshot
from leadflume.plans.visitor_index import VisitorIndex
from leadflume.sources.store import Store
from leadflume.streaming.crm import DealFacts
from tests.support import collect_tuples, write_extracts


@pytest.fixture
def leadflume(spark, capsys):
    def run_cli(command):
        main(command.split())
        return capsys.readouterr().out

    return run_cli


def test_daily_jobs_run_end_to_end(spark, leadflume, worked, tmp_path):
    snapshot_arg = f"--snapshot {tmp_path}/snapshot"
    refresh_cmd = f"refresh --input {worked} {snapshot_arg} --now"
    assert (
        leadflume(f"{refresh_cmd} 2024-04-10T06:00")
        == "Rebuilt; data updated 2024-04-10 06:00:00\n"
    )
    assert (
        leadflume(f"{refresh_cmd} 2024-04-10T18:00")
        == "Still fresh; data updated 2024-04-10 06:00:00\n"
    )
    assert leadflume(f"{refresh_cmd} 2024-04-10T18:00 --max-age-hours 6").startswith(
        "Rebuilt"
    )
    assert len(leadflume(f"superseded --folder {tmp_path}/snapshot").splitlines()) == 2

    filter_args = (
        "--today 2024-04-10 --products Team --attribution explicit --date-basis event"
    )
    leadflume(
        f"report {snapshot_arg} --output {tmp_path}/results {filter_args} --tour-basis created"
    )
    stages = (
        Store(spark, tmp_path / "results")
        .current()
        .read("funnel_stages")
        .select("stage", "total")
    )
    assert dict(collect_tuples(stages)) == {
        "web_traffic": 2,
        "leads": 2,
        "opptys": 2,
        "tour_created": 1,
        "won": 2,
    }

    leadflume(
        f"export {snapshot_arg} --file {tmp_path}/trend.csv {filter_args} --start 2024-02-20 --to-date"
    )
    assert (tmp_path / "trend.csv").read_text().splitlines()[1:] == [
        '2024-04-01,$0,0,0,0,0,0,1,"$1,200",,,'
    ]

    assert str(tmp_path / "cube") in leadflume(
        f"cube {snapshot_arg} --output {tmp_path}/cube"
    )
    assert "deal_revenue" in leadflume(f"reconcile --input {worked} {snapshot_arg}")


def test_refresh_validates_and_applies_rules_file(spark, leadflume, worked, tmp_path):
    rules_path = tmp_path / "rules.toml"
    refresh_cmd = (
        f"refresh --input {worked} --snapshot {tmp_path}/snapshot --rules {rules_path}"
    )
    rules_path.write_text("split = { Team = 0.5, Share = 0.4, Meet = 0 }")
    with pytest.raises(SystemExit):
        leadflume(refresh_cmd)

    rules_path.write_text(
        "split = { Team = 0.5, Share = 0.5, Meet = 0 }\ndefault_terms = { Team = 24 }"
    )
    leadflume(refresh_cmd)
    team_facts = read_snapshot(spark, tmp_path / "snapshot").facts.where(
        "product = 'Team'"
    )
    totals = dict(collect_tuples(team_facts.groupBy("measure").sum("value")))
    assert (totals["leads"], totals["deal_revenue"]) == (2, 2700)


def test_display_shows_selected_metric_for_scoped_snapshot(
    spark, leadflume, worked, tmp_path
):
    (tmp_path / "scope.toml").write_text('locations = ["L1"]\nproducts = ["Acme Team"]')
    leadflume(
        f"refresh --input {worked} --snapshot {tmp_path}/snapshot --scope {tmp_path}/scope.toml"
    )
    leadflume(
        f"display --snapshot {tmp_path}/snapshot --output {tmp_path}/shown --today 2024-05-01 --metric leads"
    )
    published_version = Store(spark, tmp_path / "shown").current()
    assert published_version.notes["scope"]["locations"] == ["L1"]
    assert set(collect_tuples(published_version.read("display"))) >= {
        ("stage", "leads", 1.0, "1 (20.0%)"),
        ("tile", "cost_per_lead", 600.0, "$600.00"),
        ("metric", "2024-02-01", 0.0, None),
        ("city", "London", None, None),
    }


def test_run_accepts_rules_and_metric_options(spark, leadflume, worked, tmp_path):
    (tmp_path / "rules.toml").write_text("default_terms = { Team = 24 }")
    options = f"--rules {tmp_path}/rules.toml --metric deal_revenue --products Team --grain quarter --today 2024-05-01"
    assert "2700.0" in leadflume(f"run trend_metric --input {worked} {options}")


def test_validate_exits_when_max_share_is_exceeded(leadflume, worked, tmp_path):
    validate_cmd = f"validate --input {worked} --output {tmp_path}"
    assert "unknown_city" in leadflume(validate_cmd)
    with pytest.raises(SystemExit, match="more than 20.0%"):
        leadflume(f"{validate_cmd} --max-share 0.2")


def test_merges_late_arriving_rows(leadflume, worked, tmp_path):
    assert "total_after" in leadflume(
        f"merge --input {worked} --output {tmp_path} --since 2024-12-01"
    )
    assert {path.name for path in tmp_path.iterdir()} == {"spend", "traffic", "cohorts"}


def test_restate_diffs_repaired_snapshot_against_previous_version(
    spark, leadflume, tmp_path
):
    visits = [
        (city, "2024-03-01", None, city, "Team")
        for city in ("London", "london ", "Paris")
    ]
    folder = write_extracts(
        tmp_path / "input",
        geo=[("L1", "Unit", "London", "UK", "Europe")],
        visits=visits,
    )
    refresh_cmd = f"refresh --input {folder} --snapshot {tmp_path}/snapshot --now"
    restate_cmd = f"restate --snapshot {tmp_path}/snapshot --output {tmp_path}/changes"
    leadflume(f"{refresh_cmd} 2024-04-01")
    with pytest.raises(FileNotFoundError, match="no earlier version"):
        leadflume(restate_cmd)
    leadflume(f"{refresh_cmd} 2024-04-03 --digests --repair-places")
    assert "value_change" in leadflume(restate_cmd)
    differences = Store(spark, f"{tmp_path}/changes").current().read("differences")
    changes = differences.select("product", "value", "copies_before", "copies_after")
    assert sorted(collect_tuples(changes)) == [("Team", 1, 1, 0), ("Team", 2, 0, 1)]


def test_repair_and_index_commands_publish_output(spark, leadflume, worked, tmp_path):
    assert "candidates" in leadflume(
        f"repair --input {worked} --output {tmp_path}/places --max-distance 1"
    )
    assert Store(spark, f"{tmp_path}/places").current().notes == {"max_distance": 1}
    leadflume(f"index --input {worked} --output {tmp_path}/index")
    assert not VisitorIndex(spark, f"{tmp_path}/index").bitmaps().isEmpty()


def test_stream_processes_each_new_file_exactly_once(
    spark, leadflume, worked, tmp_path
):
    landing_dir = tmp_path / "extracts" / "deals.parquet"
    landing_dir.mkdir(parents=True)
    for file_number in (1, 2):
        shutil.copy(f"{worked}/deals.parquet", landing_dir / f"{file_number}.parquet")
        leadflume(
            f"stream deal-facts --input {landing_dir.parent} --output {tmp_path}/facts"
        )
        assert DealFacts(spark, f"{tmp_path}/facts").read().count() == 18 * file_number


def test_run_prints_or_publishes_query_result(spark, leadflume, worked, tmp_path):
    assert "deal_revenue" in leadflume(f"run kpi_roas --input {worked}")
    leadflume(f"run fact_won --input {worked} --output {tmp_path}")
    assert Store(spark, tmp_path).current().read("fact_won").count() == 6


def test_run_passes_supported_options_to_query(leadflume, worked):
    assert " 4.0|" in leadflume(
        f"run kpi_roas --input {worked} --today 2024-05-01 --products Team --cities Dallas"
    )
    backlog_output = leadflume(
        f"run open_deal_backlog --input {worked} --today 2024-02-07"
    )
    assert "2024-02-06" in backlog_output and "2024-02-07" not in backlog_output


@pytest.mark.parametrize(
    "command",
    [
        "run no_such_query --input x",
        "run fact_won --input x --cities Dallas",
        "run fact_won --input x --today 2024-01-01",
        "run fact_won --input x --metric leads",
        "display --snapshot x --output y --metric tour_created",
        "report --snapshot x --output y --grain day",
    ],
)
def test_rejects_invalid_arguments(leadflume, command):
    with pytest.raises(SystemExit):
        leadflume(command)

"""Tests that a fresh snapshot is reused only if it was built with the requested options."""

from datetime import datetime

from leadflume.plans.snapshot import read_snapshot, refresh_snapshot
from tests.support import write_extracts


def test_enabling_place_repair_rebuilds_fresh_snapshot(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        geo=[("D1", "Unit", "Dallas", "US", "Americas")],
        visits=[
            (city, "2024-03-01", None, city, "Team") for city in ("Dallas", "Dalas")
        ],
    )
    snapshot_dir = f"{tmp_path}/snapshot"
    now = datetime(2024, 3, 2)
    for repair_places, is_rebuilt, visitors in [
        (False, True, 1),
        (False, False, 1),
        (True, True, 2),
        (True, False, 2),
    ]:
        assert (
            refresh_snapshot(
                spark, extracts_dir, snapshot_dir, now, repair_places=repair_places
            )
            == is_rebuilt
        )
        assert (
            read_snapshot(spark, snapshot_dir).facts.selectExpr("sum(value)").first()[0]
            == visitors
        )

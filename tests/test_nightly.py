"""The nightly close: its jobs build on each other, and a second run finds nothing to do."""

import os

import pytest

from seatledger.plans import lifecycle, snapshots
from seatledger.plans.nightly import nightly_close
from seatledger.sources.publish import latest_version, read_published


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_close_changes_nothing(spark, data_dir, tmp_path, folder):
    root, out = os.path.join(data_dir, folder), str(tmp_path / "closed")
    first = nightly_close(spark, root, out, "night 1").collect()
    assert [r.position for r in first] == [1, 2, 3, 4, 5, 6]
    assert first[0].job == "repair_booking_state"
    assert first[0].row_count == lifecycle.repair_booking_state(spark, root).count()
    assert first[5].row_count == read_published(spark, out, "occupancy").count()
    assert latest_version(spark, out) == "night 1"
    second = nightly_close(spark, out, out, "night 2").collect()
    assert snapshots.snapshot_changes(spark, out, out, "night 1", "night 2").collect() == []
    assert second[0].row_count == second[3].row_count == 0

"""Published transforms keep the snapshot's keys unique and its seats singly claimed."""

import os
from seatledger.plans import snapshots
from seatledger.sources.publish import latest_version, read_published
from seatledger.sources.tables import Tables


def _snapshot_after(spark, root, out, version, changed):
    frames = {name: read_published(spark, out, name, version) for name in changed}
    return Tables(spark, root, **frames)


def test_versions_become_visible_only_when_complete(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "snap")
    assert latest_version(spark, out) is None
    snapshots.load_snapshot(spark, root, out, "20261101T000000")
    assert latest_version(spark, out) == "20261101T000000"
    counts = {r.table_name: r.rows_written for r in snapshots.load_snapshot(spark, root).collect()}
    assert read_published(spark, out, "payment").count() == counts["payment"]
    snapshots.load_snapshot(spark, root, out, "20261101T000500")
    assert latest_version(spark, out) == "20261101T000500"

"""Tables are dealt out before tasks group them by nearly unique keys, with the same results."""

import os

from pyspark.sql import functions as F
from seatledger.plans import snapshots
from seatledger.sources import tables
from seatledger.sources.publish import read_published
from seatledger.sources.tables import Tables, read_table


def test_snapshots_are_freed_of_copies_in_parts(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "GROUPED_ROWS", 50)
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "loaded")
    snapshots.load_snapshot(spark, root, out)
    seats = read_published(spark, out, "showtime_seat")
    assert seats.count() == read_table(spark, root, "showtime_seat").distinct().count()
    assert seats.select(F.input_file_name()).distinct().count() > 1

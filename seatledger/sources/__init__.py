"""Reading snapshots and the request log; publishing new table versions."""

from seatledger.sources.tables import Tables, claims, read_table, read_table_strict

__all__ = ["Tables", "claims", "read_table", "read_table_strict"]

"""Targets: the Parquet log table, the ledger of pinned starts and the batch sink."""

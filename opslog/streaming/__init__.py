"""Structured Streaming jobs: continuous ingest, live daily KPIs and indexing.

Each uses ``foreachBatch`` with one output folder per batch id: a replayed
batch overwrites its own folder, and state from earlier batches is read with
that batch excluded, so restarts neither lose nor repeat rows.
"""

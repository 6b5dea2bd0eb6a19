"""Idempotent writers. Each can be interrupted and retried without losing or duplicating rows.

| Writer | Use case |
| --- | --- |
| `outputs.Outputs` | a table that is fully overwritten on each job run |
| `live_table.LiveTable` | a table with incremental upserts from batch loads or a stream |
| `scenario_table.ScenarioTable` | a live table in which each load replaces whole scenarios |
| `text_files`, `manifest_files` | text files with exact names and line order |
"""

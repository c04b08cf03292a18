"""Streaming queries that update warehouse tables as responses and raw rows arrive.

Responses can arrive months late and corrections can apply to decades-old data, so no stream uses a watermark.
State is one small row per business key. Each stream checkpoints inside its warehouse and writes
idempotently, so arrival order, batch boundaries and restarts do not affect its output table.
"""

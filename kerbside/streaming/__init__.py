"""Structured Streaming jobs that incrementally update stored tables as files and records arrive.

Gateways can deliver data days late. Most jobs apply late records as corrections, so they set no watermark.
The jobs in `closed_hours` and `deadlines` use arrival time instead and are append-only.
Each job produces the same final table regardless of how its input is split into micro-batches.
"""

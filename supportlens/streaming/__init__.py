"""Structured Streaming jobs: the enrichment and meeting jobs and two maintained views, restartable.

Every job writes its per-micro-batch output under ``batch_id=N`` (overwritten on
a replay of batch N), so a restart from the stream checkpoint never counts or
stores anything twice.
"""

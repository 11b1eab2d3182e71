"""Structured Streaming jobs over landed files.

Landed lines arrive as files under ``root/run_date=YYYY-MM-DD/``; the file
source picks them up oldest first.  Every job checkpoints its progress and
operator state, so stopping anywhere and restarting continues where it left
off.  Aggregates are emitted in update mode to a changelog of per-batch
folders; rewriting a batch's folder on replay makes the sink idempotent, and
the current result is, per key, the row of the latest batch.
"""

"""Structured Streaming jobs: routing with running totals, and split-join-latest enrichment.

Append outputs use Spark's file sink, which commits each micro-batch exactly
once through its metadata log.  Update outputs (running totals, latest per
product) are written by ``foreachBatch`` into one folder per batch id with
overwrite, so a retried batch replaces its own output instead of adding to it.
Every query has its own checkpoint; a restarted query resumes from it.
"""

"""Readers and writers: table snapshots, topic dumps, file-backed topics, CSV exports."""

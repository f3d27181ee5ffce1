"""Structured Streaming forms of the jobs: restartable queries with
checkpoints, watermarks and exactly-once or idempotent outputs."""

"""Structured Streaming jobs: the same results as the batch jobs, kept current
as files land.  Every query checkpoints to the shared folder and writes through
idempotent sinks, so a restart neither loses nor repeats a micro-batch."""

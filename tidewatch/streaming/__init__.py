"""Structured Streaming jobs: continuous feed ingestion, topic retraining and drift monitoring.

Sources are folders where files land; sinks are checkpointed, so a stopped query restarts
where it left off without losing or repeating rows. The same column expressions as the
batch jobs are used, so a stream's final output equals the batch result on the same input.
"""

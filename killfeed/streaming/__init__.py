"""Structured Streaming jobs over the message stream.

The stream is read with ``readStream`` (Kafka in production; a folder of
Parquet record files offline), and every job is checkpointed, so a restart
resumes after the last committed micro-batch.
"""

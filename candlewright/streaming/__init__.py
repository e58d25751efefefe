"""Structured Streaming: live candles, changelog publishing, table refresh and archiving.

Every query here is checkpointed, so a restart resumes where the last
committed micro-batch ended, and every sink is either Spark's exactly-once
file sink or a ``foreachBatch`` writer that overwrites the folder of its own
batch id, so a replayed micro-batch leaves the same files behind.
"""

"""Structured Streaming versions of the jobs.

Detection, deduplication and payload filling keep their progress in the
tables themselves (``foreachBatch`` + anti-join against what is stored), so a
restart -- even with a lost checkpoint -- re-reads input but writes nothing
twice, and no state store grows with the data.  The log follow uses the
exactly-once file sink; the phase summary is a streaming aggregation.
"""

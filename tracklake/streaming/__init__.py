"""Structured Streaming jobs that incrementally update states and counters from log files.

No watermark is used, so late rows are never dropped. Spark's state store and the job's tables retain enough history to
correct earlier results, so the output does not depend on batch boundaries or arrival order. A job processes the available
data and stops; rerunning it on the same store resumes from its checkpoint. The other tables are the streams' fixed
baseline, so a stream rejects a store in which a batch job has already applied the same log rows to them.
"""

"""Streaming jobs that incrementally update output tables as files arrive.

Each job checkpoints to its ``output`` directory. Restarted with the same directory, it resumes with
exactly-once semantics. By default it processes all available files and returns the output table;
with an interval in its ``Pace`` it keeps running.

Data may arrive months late and must still be counted, so no job uses a watermark. State that scales
with the roll is stored in RocksDB, and its input is always pre-aggregated before the shuffle to
reduce skew from hot keys.
"""

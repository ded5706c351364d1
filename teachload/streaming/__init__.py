"""Structured Streaming jobs over assignment files as they land.

Both jobs read a folder of Parquet assignment files as a stream, write findings to a Parquet
sink (exactly once, through the sink's commit log) and keep their progress in a checkpoint, so a
stopped job restarts where it left off without losing or repeating a finding.
"""

"""Structured Streaming jobs that keep results current as input rows arrive.

Each job reads its input as a stream, keeps exactly-once progress in a
checkpoint folder, and stores its result in a folder of per-batch versions
(see ``corvid.sources.changelog``) that a replayed batch overwrites, so a
restart after a stop loses nothing and counts nothing twice.
"""

"""Structured Streaming jobs: keeping the cleaned panel, national totals,
top-5 lists, merged revisions and decoded payloads current as rows arrive.

Every job checkpoints its progress and state, so a restart neither loses nor
repeats input, and every sink write is keyed by the micro-batch id, so a batch
replayed after a failure overwrites its own earlier attempt.
"""

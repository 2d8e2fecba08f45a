"""Structured Streaming versions of the collection jobs.

Envelope files are consumed once each (the checkpoint records which), so a stopped query
resumes without losing or repeating input. Outputs are written per micro-batch into a
folder named after the batch id; a replayed batch overwrites exactly its own folder, which
makes every sink idempotent. Stateful queries keep their state in the checkpoint and use no
watermark: a late envelope still updates its own (older) date or key.
"""

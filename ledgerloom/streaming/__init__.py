"""Structured Streaming versions of the sales loads.

Every job reads its input with ``readStream``, keeps its progress in a
checkpoint folder, and writes through sinks that are idempotent per
micro-batch, so a stopped job restarted on the same checkpoint neither loses
nor repeats input.
"""

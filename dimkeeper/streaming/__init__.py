"""Structured Streaming versions of the loads and the anonymiser.

Each function returns a ``DataStreamWriter`` to which the caller adds a checkpoint location and a
trigger. Spark may replay a micro-batch after a restart, so every sink here is idempotent. None uses
a watermark, because late rows must never be dropped. Long-lived state is stored in tables, where it
can grow without consuming executor memory.
"""

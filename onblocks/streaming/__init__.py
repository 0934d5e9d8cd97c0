"""Structured Streaming jobs that incrementally update tables as files arrive.

No job sets a watermark: late data is never dropped, and results do not depend on arrival order or micro-batch
boundaries. All jobs resume from their checkpoints with exactly-once semantics.
"""

"""Structured Streaming jobs that incrementally update stored tables.

Quotes can arrive many months late and must still be processed, so no job uses a watermark. State
is bounded by design instead: aggregations keep one fixed-size state row per output row, and jobs
that need to track every input row look it up in their stored table rather than in streaming state.

Each job writes its ``checkpoint`` alongside its tables and resumes from it on restart. By default
a job processes the available data and exits. With a trigger ``interval`` it keeps running.
"""

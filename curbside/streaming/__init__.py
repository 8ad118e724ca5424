"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes all data that has arrived since its checkpoint and then stops, so a scheduler
only has to rerun it. The jobs use no watermarks, because late records are always accepted.
"""

"""Operators that prepare a text corpus for language model training.

``filters`` filters documents and URLs, ``dedup`` finds duplicates, ``sensitive`` detects PII and
secrets, ``mixing`` samples sources to target weights and ``tokens`` encodes text as token ids.

Throughout this package, words are delimited by ASCII whitespace, null text is treated as empty,
and text is never truncated.
"""

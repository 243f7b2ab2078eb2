"""Operators that turn a corpus of documents into training data for language models.

Each operator takes and returns DataFrames. Unless documented otherwise, it treats null text as
empty, returns one output row per input row (including duplicates), returns an empty result for
empty input, and passes other columns through. Output columns overwrite columns of the same name.
Invalid UTF-8 bytes are treated as U+FFFD wherever text has to be decoded.
"""

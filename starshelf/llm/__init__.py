"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore any others. Unless documented
otherwise, null text is treated as empty, ids may be null or duplicated, every input row gets a
result, and empty input produces empty output.
"""

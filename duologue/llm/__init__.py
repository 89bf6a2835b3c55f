"""Operators that prepare text for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, texts are never truncated, and empty input produces an
empty result. Additional columns may have any name. If a passthrough column has the same name as an
output column, the output column overwrites it.
"""

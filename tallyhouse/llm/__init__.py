"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Nothing else in the library imports this package. Each operator takes and returns DataFrames, and
:mod:`tallyhouse.llm.queries` applies them to the tables in a source directory.
"""

"""Operators for preparing training corpora: search, deduplication, filtering, mixing, encoding.

Each module holds one operator on DataFrames; :mod:`cadence.llm.queries` applies them to a
folder of Parquet tables.
"""

"""Operators for preparing text corpora at scale: placing, deduplicating,
scoring, mixing and packing documents, and nearest-neighbour search.

Every operator takes and returns DataFrames and names its columns through
arguments, so extra columns never clash.  ``queries`` applies each operator
with production parameters to a folder of Parquet tables.
"""

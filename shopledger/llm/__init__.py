"""Preparation of text for training language models: filtering, deduplication, extraction, formatting, packing.

Every operator takes and returns DataFrames. Work on text runs inside Arrow
batches on the executors; Spark partitions, shuffles and joins it. Nothing
else in the library imports this package.
"""

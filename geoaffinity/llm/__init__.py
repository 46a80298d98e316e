"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables of one data folder.  Work that Spark's own
functions cannot state runs inside tasks on Arrow batches with numpy; Spark
partitions, shuffles and aggregates everything else.
"""

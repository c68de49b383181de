"""Operators for preparing text corpora: filters, deduplication, mixing, packing, archives.

Each module holds one operator with a general interface, and one function of
``(spark, folder)`` that applies it to a whole table of a corpus folder.
"""

"""Preparation of text corpora for training: scans, deduplication, filtering, mixing, encoding.

Every operator takes and returns DataFrames; ``queries`` holds the jobs over a folder of tables.
"""

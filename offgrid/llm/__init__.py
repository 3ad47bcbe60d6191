"""Operators that prepare text corpora for training language models, and the jobs that run them.

Nothing outside this subpackage imports it. Operators take DataFrames; ``jobs`` holds the runnable
``(spark, tables_dir)`` functions.
"""

"""Preparing text corpora for language models: cleaning, deduplication, screening and tokenising.

Each module holds one operator over DataFrames and the job that applies it to
a folder of tables. Jobs take ``(spark, tables_dir)`` and return a DataFrame.
"""

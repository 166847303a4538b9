"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
job of (spark, tables_dir) that applies it to the ``documents``, ``pages`` or
``conversations`` table. Jobs read whole tables and whole texts.
"""

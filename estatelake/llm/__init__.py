"""Preparation of text corpora for language-model training.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface, and the job that applies it to a folder of tables (``documents``,
``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``).
"""

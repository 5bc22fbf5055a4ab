"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents, vectors or web archive
records. The jobs at the end of a module read whole tables from a folder
(``<folder>/<table>.parquet``) and return one row per document, piece or vector.
"""

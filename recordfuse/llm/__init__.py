"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; `queries` applies them to a folder of tables.
The operators treat `doc_id` as the identity of a document, read whole texts and keep their
working data in bounded pieces inside Spark tasks.
"""

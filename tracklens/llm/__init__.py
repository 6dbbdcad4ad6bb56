"""Preparation of text corpora for language-model training.

Operators take and return DataFrames of documents (doc_id, text, lang, source,
n_chars) or embeddings; ``jobs`` applies them to the tables of a folder.
"""

"""Preparation of training data for language models: documents, pages, embeddings and conversations.

Every operator takes and returns DataFrames. Texts are read whole; a null text
counts as an empty one. Documents carry a ``doc_id`` and a ``text``; rows that share
a ``doc_id`` are one document stored more than once.
"""

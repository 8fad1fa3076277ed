"""Preparing text corpora for language-model training.

Each module holds one operation on a DataFrame of documents, conversations
or vectors; ``queries`` applies them to a folder of tables.
"""

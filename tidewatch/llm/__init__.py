"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
captures; ``queries`` applies them to a folder of tables.
"""

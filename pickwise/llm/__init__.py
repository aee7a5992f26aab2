"""Operators that preprocess a web crawl into training data for language models.

Input documents are a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is always treated as empty.
"""

"""Operators that prepare a document corpus for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame;
``queries`` holds one job per operator over a folder of tables.
"""

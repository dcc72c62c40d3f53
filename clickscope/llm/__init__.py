"""Corpus operators for building language-model training data from a table of documents.

Every operator takes DataFrames and returns a DataFrame; the functions that
take ``(spark, table_dir)`` apply one of them to a whole table folder.
"""

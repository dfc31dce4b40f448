"""Preparation of language-model training data: filtering, deduplication,
decontamination, tokenisation, packing and archiving of documents.

Each module holds one operator, a function from DataFrames to a DataFrame
with its own parameters; :mod:`cardwatch.llm.jobs` applies them to a folder of
tables.  Nothing else in the library depends on this package.
"""

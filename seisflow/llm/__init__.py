"""Operators for preparing large text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`seisflow.llm.queries`
applies them to the ``documents``, ``pages`` and ``embeddings`` tables. Nothing
else in the library imports this package.
"""

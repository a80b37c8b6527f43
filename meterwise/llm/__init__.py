"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own parameters; :mod:`meterwise.llm.queries` applies them
to the tables of a corpus folder.
"""

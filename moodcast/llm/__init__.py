"""Preparing web text as language-model training data, as Spark jobs.

Each module holds one operator on DataFrames; :mod:`moodcast.llm.queries` applies them to a
folder of input tables.
"""

"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with its own general interface; ``reports`` applies
them to the tables ``documents``, ``labels`` and ``benchmark`` of a data folder.
"""

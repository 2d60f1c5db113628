"""Operators that prepare text for training language models.

Every operator is a function over DataFrames and reads whole texts. ``jobs`` applies
each of them to its table; ``corpus_pipeline.py`` at the top of the repository chains
five of them.
"""

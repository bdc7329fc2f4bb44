"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame out) and the ready-made job that applies it to the ``documents`` or
``embeddings`` table of an input folder.
"""

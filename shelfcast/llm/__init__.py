"""Operators that prepare large text corpora for training language models.

Each module holds one operator with a ``DataFrame -> DataFrame`` interface;
``queries`` applies them to the tables of a corpus folder (``documents``,
``pages``, ``benchmark``, ``embeddings``, ``labels``, ``conversations``). Nothing outside this
subpackage imports it.
"""

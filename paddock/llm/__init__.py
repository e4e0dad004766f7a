"""Operators that turn raw crawled text into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the ``documents``, ``embeddings``, ``labels`` and ``benchmark``
tables with production parameters.
"""

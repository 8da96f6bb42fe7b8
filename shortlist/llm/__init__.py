"""Operators that turn documents into training data: filtering, deduplication, scanning, mixing and tokenisation.

Most take a DataFrame with an integer ``doc_id`` and a string ``text``; others work on chat turns or on vectors.
Nothing else in the library imports this package.
"""

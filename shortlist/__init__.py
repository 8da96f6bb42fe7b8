"""Rank and cache business-listing search results on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources`` readers
and writers. The jobs in ``plans`` (batch), ``streaming`` and ``models`` are built on top of them.
"""

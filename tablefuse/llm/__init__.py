"""Preparing text corpora for language-model training, as Spark jobs.

One module per operation; ``queries`` applies each to the standard tables.
Nothing else in the library imports this package.
"""

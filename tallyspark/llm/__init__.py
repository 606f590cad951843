"""Preparing text corpora for language-model training.

Each module holds one DataFrame operator over a table of documents: near-duplicate
classes, boilerplate lines, shards, languages, source mixtures, page text, quality
scores, n-gram scores, fingerprints and benchmark passages.  ``jobs`` applies them to
the tables of a folder.
"""

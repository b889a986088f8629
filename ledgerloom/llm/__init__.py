"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors;
``queries`` applies them to the tables of a data folder. A document table has
at least ``doc_id`` and ``text``; ``doc_id`` names a document.
"""

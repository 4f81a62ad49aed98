"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any
further columns). Operators read only the columns they need, so extra columns of any name
pass through or are ignored. ``queries`` applies them to a folder of tables.
"""

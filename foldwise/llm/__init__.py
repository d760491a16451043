"""Text corpus preprocessing for language-model training.

Operators take DataFrames and resolve their inputs by column name: ``doc_id`` and ``text`` for
documents, and ``page_id``, ``url`` and ``html`` for pages. All other columns are ignored,
regardless of name. ``queries`` applies each operator to a full table. Nothing else in the library
depends on this package.
"""

"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Per-document operators
are column expressions, so they work on any table. Cross-document operators return either a separate result table
or the input rows with the input columns. In both cases, the input may contain additional columns.
"""

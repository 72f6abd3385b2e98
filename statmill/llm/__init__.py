"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a ``doc_id`` (bigint) and a ``text``. Operators that *score* or *classify*
documents read only their documented columns and return their own output schema. Operators that
*filter* or *edit* documents preserve the input columns, regardless of their names.
``statmill.llm.queries`` applies each operator to the tables in a data directory. Nothing else in
the library depends on this package.
"""

"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with a ``text`` column and, where identity or order matters, an integer ``doc_id``.
Unless an operator documents otherwise:

- Null texts are treated as empty strings, and texts are never truncated.
- Each row is a separate document, even if its id is null or the row is a duplicate.
- Empty input produces an empty result with the usual output schema.
- Extra columns pass through, but an output column overwrites an input column of the same name.
"""

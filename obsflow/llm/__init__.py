"""Text preprocessing for language model training: filtering, deduplication and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
preserve every input row and add their own columns, replacing any with the same name. Empty input
produces empty output. Null text is treated as an empty string, and text is never truncated.

Nothing else in the library depends on this package.
"""

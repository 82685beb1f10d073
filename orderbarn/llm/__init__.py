"""Text corpus preparation for language model training: filtering, deduplication, redaction and tokenisation.

Operators take a DataFrame of documents with a ``text`` column and, where documented, a ``doc_id`` column. Other
columns pass through unchanged unless an operator adds a column of the same name, which overwrites them. Nothing else
in the library depends on this package.
"""

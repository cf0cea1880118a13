"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Null text is
treated as empty. Rows with the same ID and text count as one document and all get the same result.
Documents are ranked by ascending ID, nulls last. An operator that adds a column overwrites any
input column with that name and leaves the others unchanged.
"""

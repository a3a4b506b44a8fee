"""Operators that turn a corpus of documents and embeddings into training data.

Text operators take a DataFrame with `doc_id` and `text`; vector operators take one with `vec_id`
and `embedding`. Other columns, regardless of name, are ignored by reporting operators and passed
through by filtering operators. Nothing else in the library depends on this package.
"""

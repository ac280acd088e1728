"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text`; embeddings are rows with an integer `vec_id`
and an `embedding`. The `queries` module applies each operator to the input tables.
"""

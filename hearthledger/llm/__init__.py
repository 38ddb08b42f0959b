"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, all operators follow the same input conventions:

- ``doc_id`` is the document key. Rows with a null key are dropped, and rows that share a key are
  deduplicated by keeping the one whose text sorts last.
- A null ``text`` is treated as empty. Texts are never split, so the longest one must fit in a
  task's memory, where it takes about thirty times its size.
- Columns that an operator does not use are ignored, regardless of their names.
- An empty input produces an empty result with the usual schema.
"""

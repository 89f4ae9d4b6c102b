"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

* ``docs`` has an integer ``doc_id`` and a ``text`` column. Extra columns never cause name collisions: reports omit
  them, and functions that return documents pass them through unchanged.
* A document is identified by its id and text. Rows that match on both are duplicates of one document and get the
  same result. A null id is a valid id and sorts first.
* A null text has no words. Texts are never truncated.
* An empty input produces an empty result with the usual schema.
* Intermediate results are written as Parquet under ``spark.checkpoint.dir``, so they survive executor loss.
"""

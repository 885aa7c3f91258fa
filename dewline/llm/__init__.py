"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

* A documents table has the columns ``doc_id`` and ``text``. Other columns are ignored or passed
  through, regardless of name.
* Null text is treated as an empty string. Null ids are preserved like any other id.
* Each input row produces a result, so duplicates are preserved and empty input gives empty output.
* Texts are never truncated. A task holds one Arrow batch in memory, plus working arrays for one
  small chunk of texts.
* Reused intermediate results are materialized under ``spark.checkpoint.dir``, so an executor
  failure loses only its running tasks.
"""

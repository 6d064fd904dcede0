"""Operators that turn crawled pages and raw documents into training data for language models.

Document tables have the columns ``doc_id`` and ``text``; page tables have ``page_id``, ``url``
and ``html``. All operators follow these conventions:

* Null text is treated as an empty string. Input text is never truncated.
* A document is identified by both its id and its text. Null ids are valid and sort first.
  Rows with the same id but different text are distinct documents; rows matching on both get the same result.
* Extra columns are ignored, regardless of their names. Functions that return the documents
  themselves pass them through unchanged.
* Empty input produces empty output.
"""

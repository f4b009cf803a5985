"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Documents are DataFrames with ``doc_id`` and ``text``;
pages have ``page_id``, ``url`` and ``html``. Additional columns may have any name: operators that report on
documents ignore them, and operators that filter or rewrite documents pass them through.
"""

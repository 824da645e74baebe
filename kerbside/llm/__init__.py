"""Operators that turn a crawled text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`; pages have `page_id`, `url` and `html`.
Unless documented otherwise, operators treat null text as empty, process text without truncation,
return an empty result for empty input, and ignore extra columns regardless of their names.
Operators that filter or rewrite documents return exactly their input columns.
"""

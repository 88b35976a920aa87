"""Operators that prepare text corpora for training language models.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id,
url, html), ``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text),
each one Parquet dataset ``<root>/<name>.parquet``.
"""

"""Operators that turn a raw text corpus into training data for language models.

Document DataFrames have ``doc_id`` and ``text`` columns. Token ids are stored as *packed ids*: a
single binary value of little-endian unsigned 32-bit integers. ``numpy.frombuffer(ids, "<u4")``
reads this format, and Spark can slice, concatenate and checksum it without a Python UDF.

Nothing else in the library depends on this package. Its built-in jobs are defined in ``jobs``.
"""

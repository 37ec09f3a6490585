"""Text corpus preparation for language model training.

Documents are rows with ``doc_id`` and ``text``. Any column may be null, rows may be duplicated, and
extra columns may have any name. Each operator documents how it handles these cases.
"""

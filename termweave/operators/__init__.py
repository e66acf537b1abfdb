"""DataFrame-to-DataFrame operators.

They share a few schemas:

- a **corpus** has a unique, non-null ``doc_id`` (string or numeric) and a ``text``;
- **postings** have one row per ``term`` and ``doc_id``, with ``positions`` and their count ``tf``;
- **weights** have one row per ``term`` and ``doc_id``, with the L2-normalized tf-idf ``weight``.
"""

"""Suffix-array deduplication: remove every long byte substring that also occurs earlier in the corpus.

Two suffixes share an ``n``-byte prefix if and only if prefix doubling gives them the same rank at
depth ``n``. Here a rank is the position of the earliest suffix with that prefix, so a position is a
repeat if and only if it differs from its rank. Hashes are used only for candidate selection and
partitioning; string equality is determined solely by bytes and ranks.

* ``stretches`` filters out text that cannot be part of a repeat.
* ``seeds`` ranks every remaining position by its first few bytes.
* ``doubling`` sorts rank pairs at increasing offsets and reranks them, up to the target length.
* ``removal`` runs these steps and removes the repeats from the documents.
"""

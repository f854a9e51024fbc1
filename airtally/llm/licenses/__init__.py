"""License scanning.

* ``templates`` defines the reference license texts.
* ``matching`` compares passages with the templates by cosine similarity of sparse TF-IDF vectors.
* ``scan`` checks every file; unmatched files inherit from the nearest license file up the directory tree.
"""

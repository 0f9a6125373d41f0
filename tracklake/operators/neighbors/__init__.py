"""Batch nearest-neighbor search over all items.

``cosine`` provides exact search over dense vectors, ``approximate`` searches them to a target recall, and ``sparse``
handles sets and sparse vectors. These modules decide which queries to compare with which candidates. ``tiles`` groups
the comparisons into tasks of bounded size, and the two ``scoring`` modules run inside those tasks. Large searches read
their candidates from materialized ``packs``.
"""

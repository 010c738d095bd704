"""Analyses and their building blocks, implemented as DataFrame transformations.

Arguments named ``person``, ``periods``, ``eras``, ``cohort``, ``concept`` and ``relationships`` are
tables with the schemas declared in :mod:`cohortlens.sources.schemas`.

Tables may be heavily skewed by person, drug or cohort. Rows are therefore pre-aggregated to a grain
bounded by the date range and the vocabulary size, such as person and day or person and drug, before
a window or join shuffles them by person. Where raw rows have to be joined,
:mod:`cohortlens.operators.skew` distributes the hot keys across partitions.
"""

"""Incidence and drug-outcome analytics over longitudinal patient records, on Spark."""

from cohortlens.sources.cdm import CatalogSchema, Source
from cohortlens.sources.jdbc import JdbcConnection, JdbcSchema
from cohortlens.study import StudyWindow, YearRange

__all__ = [
    "CatalogSchema",
    "JdbcConnection",
    "JdbcSchema",
    "Source",
    "StudyWindow",
    "YearRange",
]

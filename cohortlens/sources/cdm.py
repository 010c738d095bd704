"""Access to a data source's tables in the clinical common data model (CDM)."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources import schemas
from cohortlens.sources.jdbc import JdbcSchema
from cohortlens.sources.storage import exists, is_single_file, escape_glob

_VOCABULARY_TABLES = ("concept", "concept_relationship", "cdm_source")
# By default a stream ignores new files with timestamps over a week older than the latest, as in a backfill.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class CatalogSchema:
    """A table location that refers to a schema in the Spark catalog."""

    name: str


# A plain string is a folder that holds one ``<table>.parquet`` file or folder per table.
Location = str | CatalogSchema | JdbcSchema


@dataclass(frozen=True)
class Source:
    """Input locations for a job. Every job also accepts a single location instead.

    Attributes:
        location: The location of the patient tables.
        cohort_location: The location of the cohort table, if stored separately from the patient tables.
        cohort_table: The name of the cohort table.
        vocabulary_location: The location of ``concept``, ``concept_relationship`` and ``cdm_source``, if separate.
        name: The label for results and file names. Overrides the name in ``cdm_source``.
    """

    location: Location
    cohort_location: Location | None = None
    cohort_table: str = "cohort"
    vocabulary_location: Location | None = None
    name: str | None = None

    @classmethod
    def of(cls, source: "Source | Location") -> "Source":
        """Return a ``Source`` unchanged, or create one from a single location that holds all tables."""
        return source if isinstance(source, cls) else cls(source)

    def locate(self, table: str) -> tuple[Location, str]:
        """Return the location and physical name of a declared table."""
        if table == "cohort":
            return self.cohort_location or self.location, self.cohort_table
        if table in _VOCABULARY_TABLES:
            return self.vocabulary_location or self.location, table
        return self.location, table


SourceLike = Source | Location


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path in a folder. Jobs write the same layout, so their output can be used as a source."""
    return f"{folder}/{name}.parquet"


class Cdm:
    """Lazily loads a source's tables and validates them against their declared schemas.

    The properties select only the columns that the analyses need, so a source may omit the others.
    """

    def __init__(self, spark: SparkSession, source: SourceLike):
        self.spark = spark
        self.source = Source.of(source)

    def table(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, defaulting to all declared columns."""
        return schemas.conform_to_schema(self._open(table), table, columns)

    def stream(
        self, table: str, *columns: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Like :meth:`table`, but return a streaming DataFrame over the files added to the table."""
        location, name = self.source.locate(table)
        if isinstance(location, JdbcSchema):
            raise ValueError(
                f"{table} is in a database and cannot be streamed; extract it to files first"
            )
        validated_columns = self.table(table, *columns).columns
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if isinstance(location, CatalogSchema):
            return schemas.conform_to_schema(
                reader.table(f"{location.name}.{name}"), table, validated_columns
            )
        path = escape_glob(get_table_path(location, name))
        if is_single_file(self.spark, get_table_path(location, name)):
            # The streaming file source rejects a single-file path, but accepts a glob matching only that file.
            path = path.removesuffix("parquet") + "{parquet}"
        return (
            reader.schema(schemas.get_schema_ddl(table, validated_columns))
            .parquet(path)
            .select(validated_columns)
        )

    def is_bucketed(self, table: str) -> bool:
        """Return whether a patient table is bucketed by its person key."""
        location, name = self.source.locate(table)
        if not isinstance(location, CatalogSchema):
            return False
        columns = self.spark.catalog.listColumns(f"{location.name}.{name}")
        return [column.name.lower() for column in columns if column.isBucket] == [
            schemas.PERSON_KEYS[table]
        ]

    def _open(self, table: str) -> DataFrame:
        location, name = self.source.locate(table)
        if isinstance(location, JdbcSchema):
            return location.read(self.spark, table, name).rows
        if isinstance(location, CatalogSchema):
            return self.spark.table(f"{location.name}.{name}")
        return self.spark.read.parquet(escape_glob(get_table_path(location, name)))

    @cached_property
    def person(self) -> DataFrame:
        return self.table("person", *schemas.PERSON_COLUMNS)

    @cached_property
    def periods(self) -> DataFrame:
        return self.table("observation_period", *schemas.PERIOD_COLUMNS)

    @cached_property
    def eras(self) -> DataFrame:
        return self.table("drug_era", *schemas.ERA_COLUMNS)

    @cached_property
    def cohort(self) -> DataFrame:
        return self.table("cohort", *schemas.COHORT_COLUMNS)

    @cached_property
    def concept(self) -> DataFrame:
        return self.table("concept", "concept_id", "concept_name")

    @cached_property
    def relationships(self) -> DataFrame:
        return self.table("concept_relationship")

    @cached_property
    def negative_controls(self) -> DataFrame | None:
        """Valid drug-outcome pairs presumed unrelated, or ``None`` if the table is missing or the source is JDBC."""
        location, name = self.source.locate("negative_control")
        if isinstance(location, CatalogSchema):
            table_exists = self.spark.catalog.tableExists(f"{location.name}.{name}")
        else:
            table_exists = not isinstance(location, JdbcSchema) and exists(
                self.spark, get_table_path(location, name)
            )
        return (
            self.table("negative_control").filter("invalid_reason IS NULL")
            if table_exists
            else None
        )

    @cached_property
    def source_name(self) -> str:
        """The configured source name, falling back to the name in the single row of ``cdm_source``."""
        if self.source.name is not None:
            return self.source.name
        rows = self.table("cdm_source", "cdm_source_name").take(2)
        if len(rows) != 1 or rows[0].cdm_source_name is None:
            raise ValueError(
                "cdm_source must hold exactly one name, unless the source is given one"
            )
        return rows[0].cdm_source_name

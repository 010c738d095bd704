"""Parse and validate the raw lines of uploaded cohort files into typed episodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    expr,
    get,
    inline,
    lit,
    regexp_replace,
    split,
    struct,
    when,
)

from cohortlens.functions.columns import alias_columns
from cohortlens.sources.schemas import COHORT_COLUMNS

IS_ACCEPTED = "status = 'ok'"

_PADDING_CHARS = " \t\r"
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'
# Up to 18 digits always fit in a bigint.
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_DATE_FROM_1900_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
# End date values that mark an episode as open-ended.
_MISSING_END_DATE_VALUES = ("", "NA")


def parse_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse each non-header line, adding a ``status`` and the cohort columns (null unless the status is ``ok``).

    The error statuses are, in order of precedence, ``malformed``, ``bad_id``, ``bad_date`` and
    ``reversed``. Invalid input never fails the job.
    """
    field_columns = {
        f"field_{i}": _trim_and_unquote(get("fields", i))
        for i in range(len(COHORT_COLUMNS))
    }
    typed_columns = {
        "cohort_definition_id": _cast_if_matches("field_0", _ID_PATTERN, "bigint"),
        "subject_id": _cast_if_matches("field_1", _ID_PATTERN, "bigint"),
        "cohort_start_date": _cast_if_matches(
            "field_2", _DATE_FROM_1900_PATTERN, "date"
        ),
        "cohort_end_date": _cast_if_matches("field_3", _DATE_FROM_1900_PATTERN, "date"),
        "open_ended": col("field_3").isin(*_MISSING_END_DATE_VALUES),
    }
    status_expr = f"""CASE WHEN line_text IS NULL OR size(fields) <> {len(COHORT_COLUMNS)} THEN 'malformed'
                      WHEN cohort_definition_id IS NULL OR subject_id IS NULL THEN 'bad_id'
                      WHEN cohort_start_date IS NULL OR (cohort_end_date IS NULL AND NOT open_ended) THEN 'bad_date'
                      WHEN cohort_end_date < cohort_start_date THEN 'reversed'
                      ELSE 'ok' END"""
    return (
        raw_lines.filter("line_no <> 1")
        .withColumn("fields", split("line_text", ","))
        .withColumns(field_columns)
        # The generator blocks predicate pushdown, which would duplicate the parsing in each downstream filter.
        .select("*", inline(array(struct(*alias_columns(**typed_columns)))))
        .withColumn("status", expr(status_expr))
        .selectExpr(
            *raw_lines.columns,
            "status",
            *(f"if({IS_ACCEPTED}, {name}, NULL) AS {name}" for name in COHORT_COLUMNS),
        )
    )


def accepted_episodes(lines: DataFrame) -> DataFrame:
    """Return the accepted rows of :func:`parse_lines` as a cohort table, without deduplicating."""
    return lines.filter(IS_ACCEPTED).select(*COHORT_COLUMNS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected rows of :func:`parse_lines`, with the details needed to locate and fix them."""
    return lines.filter(f"NOT {IS_ACCEPTED}").select(
        "line_id", "file_name", "line_no", "line_text", "status"
    )


def _trim_and_unquote(field: Column) -> Column:
    return regexp_replace(btrim(field, lit(_PADDING_CHARS)), _QUOTED_PATTERN, "$1")


def _cast_if_matches(column_name: str, pattern: str, data_type: str) -> Column:
    column = col(column_name)
    return when(column.rlike(pattern), column.try_cast(data_type))

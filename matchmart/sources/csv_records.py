"""Parse many small CSV files, each with its own header, delivered as a single table of records.

The table holds ``file_id``, ``record_no`` (0 is the header) and ``record_text``. Parsing is
distributed; no step requires all of a file's records to be in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.cells import quoted
from matchmart.operators.aggregates import aggregate_by
from matchmart.operators.joins import keep_with_parent, lookup_required
from matchmart.operators.reshape import derive_columns

# A field is fully quoted with inner quotes doubled, or contains no quote, comma or line break.
# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_IS_WELL_FORMED = (
    rf"record_text RLIKE r'^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z'"
)
_FIELDS_EXPR = f"regexp_extract_all(concat(',', record_text), r',({_FIELD_PATTERN})')"


def _unquote(field: str) -> str:
    """Return SQL that unquotes a field. An empty field becomes null, or ``''`` if it was quoted."""
    inner_expr = f"substring({field}, 2, length({field}) - 2)"
    return (
        f"""CASE WHEN startswith({field}, '"') THEN replace({inner_expr}, '""', '"')"""
        f" WHEN {field} <> '' THEN {field} END"
    )


_HEADER_NAMES_EXPR = (
    f"transform({_FIELDS_EXPR}, field -> coalesce({_unquote('field')}, ''))"
)


def validate_files(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per file with its validation results and whether it can load as ``columns``.

    ``bad_records`` counts data records that are malformed or whose field count differs from the
    header's. Header-dependent results are null if the header is missing or malformed.
    """
    record_metadata = records.withColumn("wanted", F.lit(list(columns))).selectExpr(
        "file_id",
        "record_no",
        "wanted",
        f"CASE WHEN {_IS_WELL_FORMED} THEN size({_FIELDS_EXPR}) END AS n_fields",
        f"CASE WHEN record_no = 0 AND {_IS_WELL_FORMED} THEN {_HEADER_NAMES_EXPR} END AS names",
    )
    # Grouping by field count puts valid records in the header's group, so no join is needed.
    field_count_stats = aggregate_by(
        record_metadata,
        ["file_id", "n_fields"],
        n_records="count_if(record_no <> 0)",
        fits="bool_or(names IS NOT NULL)",
        missing="max(array_size(array_except(wanted, names)))",
        repeated="max(array_size(array_distinct(names)) < array_size(names))",
    )
    file_stats = aggregate_by(
        field_count_stats,
        ["file_id"],
        n_records="sum(n_records)",
        n_columns="max(if(fits, n_fields, NULL))",
        bad_records="if(bool_or(fits), sum(if(fits, 0, n_records)), NULL)",
        missing_columns="max(missing)",
        repeated_header="max(repeated)",
    )
    is_valid = "bad_records = 0 AND missing_columns = 0 AND NOT repeated_header"
    return derive_columns(file_stats, loadable=f"coalesce({is_valid}, false)")


def parse_files(
    records: DataFrame, loadable_files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse the data records of ``loadable_files`` into ``columns``, matched by header name."""
    headers = keep_with_parent(
        records.where("record_no = 0"), loadable_files, ["file_id"]
    )
    parsed_headers = derive_columns(headers, names=_HEADER_NAMES_EXPR).withColumn(
        "wanted", F.lit(list(columns))
    )
    column_positions = parsed_headers.selectExpr(
        "file_id",
        "transform(wanted, name -> int(array_position(names, name)) - 1) AS positions",
    )
    data_records = lookup_required(
        records.where("record_no <> 0"), column_positions, ["file_id"]
    )
    raw_fields = derive_columns(data_records, fields=_FIELDS_EXPR).selectExpr(
        "file_id",
        "record_no",
        *(
            f"fields[positions[{i}]] AS {quoted(name)}"
            for i, name in enumerate(columns)
        ),
    )
    return derive_columns(
        raw_fields, **{name: _unquote(quoted(name)) for name in columns}
    )

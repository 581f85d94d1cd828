"""SQL expressions that parse raw feed strings into typed values.

Parsing never raises. A value that has content but cannot be parsed is *malformed*: it becomes
null, and :func:`is_malformed` detects it so that a job can reject or quarantine the row.
"""

from collections.abc import Sequence
from enum import Enum

# Accepted boolean values (case-insensitive).
TRUE_VALUES = ("true", "t", "1", "yes", "y")
FALSE_VALUES = ("false", "f", "0", "no", "n")

UNKNOWN = "Unknown"
DECIMAL_TYPE = "decimal(18,6)"

_YEAR_FIRST_PATTERN = r"^ *[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2} *\z"
_DAY_FIRST_PATTERN = r"^ *([0-9]{1,2})/([0-9]{1,2})/([1-9][0-9]{3}) *\z"


class ColumnKind(Enum):
    """The logical type of a feed column."""

    ID = "id"
    INTEGER = "integer"
    DECIMAL = "decimal"
    NAME = "name"
    DATE = "date"
    FLAG = "flag"
    TEXT = "text"


# Characters allowed for each numeric kind; all others are stripped.
ALLOWED_CHARACTERS = {
    ColumnKind.ID: "0-9",
    ColumnKind.INTEGER: "0-9",
    ColumnKind.DECIMAL: "0-9.-",
}


def quoted(column: str) -> str:
    """Quote an arbitrary column name from a file header as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def clean_text(cell: str) -> str:
    """Trim spaces and convert blanks to null. Tabs, case and Unicode form are preserved."""
    return f"CASE WHEN trim({cell}) <> '' THEN trim({cell}) END"


def text_or_unknown(cell: str) -> str:
    """Apply :func:`clean_text`, defaulting to ``Unknown`` for null or blank values."""
    return f"coalesce({clean_text(cell)}, '{UNKNOWN}')"


def clean_int(cell: str) -> str:
    """Strip non-digits and cast to int: ``bo3`` is 3, ``-5`` is 5 and ``16.0`` is 160."""
    return _clean_number(cell, ColumnKind.INTEGER, "int", usual="0-9")


def clean_id(cell: str) -> str:
    """Strip non-digits and cast to bigint, so ``#11``, ``e11`` and ``0011`` are the same id."""
    return _clean_number(cell, ColumnKind.ID, "bigint", usual="0-9")


def clean_decimal(cell: str) -> str:
    """Keep only digits, decimal points and minus signs, and cast to a decimal with scale 6.

    For example, ``75.0%`` becomes 75 and ``1,5`` becomes 15.
    """
    return _clean_number(cell, ColumnKind.DECIMAL, DECIMAL_TYPE, usual="0-9.")


def _clean_number(cell: str, kind: ColumnKind, sql_type: str, usual: str) -> str:
    # Fast path: most values are already clean, and matching takes half the time of regexp_replace.
    # Values with no digits skip the cast, since a failed cast throws a costly internal exception.
    return (
        rf"try_cast(CASE WHEN {cell} RLIKE r'^[{usual}]+\z' THEN {cell}"
        f" WHEN {cell} RLIKE '[0-9]' THEN regexp_replace({cell}, '[^{ALLOWED_CHARACTERS[kind]}]+', '')"
        f" END AS {sql_type})"
    )


def clean_bool(cell: str) -> str:
    """Parse a boolean, ignoring case and surrounding spaces. Unrecognized values become null."""
    return (
        rf"CASE WHEN {cell} RLIKE r'(?i)^ *({'|'.join(TRUE_VALUES)}) *\z' THEN true"
        rf" WHEN {cell} RLIKE r'(?i)^ *({'|'.join(FALSE_VALUES)}) *\z' THEN false END"
    )


def clean_date(cell: str) -> str:
    """Parse a year-month-day or day/month/year date with a four-digit year; otherwise null."""
    return (
        f"try_cast(CASE WHEN {cell} RLIKE r'{_YEAR_FIRST_PATTERN}' THEN {cell}"
        f" WHEN {cell} RLIKE r'{_DAY_FIRST_PATTERN}'"
        f" THEN regexp_replace({cell}, r'{_DAY_FIRST_PATTERN}', '$3-$2-$1') END AS date)"
    )


_CLEANERS = {
    ColumnKind.ID: clean_id,
    ColumnKind.INTEGER: clean_int,
    ColumnKind.DECIMAL: clean_decimal,
    ColumnKind.NAME: clean_text,
    ColumnKind.DATE: clean_date,
    ColumnKind.FLAG: clean_bool,
}

FALLIBLE_KINDS = (
    ColumnKind.ID,
    ColumnKind.INTEGER,
    ColumnKind.DECIMAL,
    ColumnKind.DATE,
)

# Values with at most this many characters cannot overflow.
_SAFE_LENGTH = {ColumnKind.ID: 18, ColumnKind.INTEGER: 9, ColumnKind.DECIMAL: 11}


def clean(cell: str, kind: ColumnKind) -> str:
    """Parse the value according to its column kind. Free text is returned unchanged."""
    return cell if kind is ColumnKind.TEXT else _CLEANERS[kind](cell)


def has_value(cell: str, kind: ColumnKind) -> str:
    """Build a predicate that is true if the raw value is non-null after cleaning.

    Spark pushes a filter on a cleaned column below the projection, which would clean every value
    twice. This predicate handles the common case with byte comparisons, and its null check is
    pushed down to the scan.
    """
    if kind is ColumnKind.NAME:
        return f"({cell} IS NOT NULL AND trim({cell}) <> '')"
    parseable_expr = f"{clean(cell, kind)} IS NOT NULL"
    if kind in _SAFE_LENGTH:
        parseable_expr = f"({_is_simple_number(cell, kind)} OR {parseable_expr})"
    return f"({cell} IS NOT NULL AND {parseable_expr})"


def _is_simple_number(cell: str, kind: ColumnKind) -> str:
    # ':' follows '9' in ASCII, so this range matches exactly the strings that start with a digit.
    predicate = f"{cell} >= '0' AND {cell} < ':' AND octet_length({cell}) <= {_SAFE_LENGTH[kind]}"
    if kind is ColumnKind.DECIMAL:
        predicate += f" AND NOT contains({cell}, '-') AND substring_index({cell}, '.', 2) = {cell}"
    return predicate


def is_malformed(cell: str, kind: ColumnKind) -> str:
    """Build a predicate matching overflows, invalid numbers like ``1.2.3``, and invalid dates."""
    content_pattern = (
        f"[{ALLOWED_CHARACTERS[kind]}]" if kind in ALLOWED_CHARACTERS else "[^ ]"
    )
    return f"({cell} IS NOT NULL AND NOT {has_value(cell, kind)} AND {cell} RLIKE '{content_pattern}')"


def any_malformed(cells: Sequence[str], kind: ColumnKind) -> str:
    """Check whether any value is malformed, without generating :func:`is_malformed` code for each.

    The full check runs in a lambda, which Spark interprets, so numeric kinds first use a
    code-generated precheck to skip it for typical rows.
    """
    full_check = (
        f"exists(array({', '.join(cells)}), cell -> {is_malformed('cell', kind)})"
    )
    if kind is ColumnKind.DATE:
        return full_check
    if kind is ColumnKind.DECIMAL:
        prechecks = (f"NOT ({_is_simple_number(cell, kind)})" for cell in cells)
    else:
        prechecks = (f"octet_length({cell}) > {_SAFE_LENGTH[kind]}" for cell in cells)
    return f"if({' OR '.join(prechecks)}, {full_check}, false)"

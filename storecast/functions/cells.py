"""Parse typed values from the string cells of daily reports and uploaded files.

These helpers are applied to many columns at once, so they take and return SQL expression strings.
"""

from __future__ import annotations

from storecast.functions.sql_text import to_sql_literals

ASCII_SPACE = " \t\n\x0b\f\r"

# Dates outside these years are placeholders. The range also caps a series at about 213,000 days.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# Numbers of this magnitude or greater are treated as invalid.
NUMBER_LIMIT = 10**9

# State holiday codes: public holiday, Easter holiday and Christmas.
HOLIDAY_CODES = ("a", "b", "c")
NO_HOLIDAY = "0"

# Spark's casts also accept strings such as "512d", "NaN" or "2025-1-2", so validate the format first.
_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_ISO_DATE = r"\A\s*+\d{4}-\d\d-\d\d\s*+\z"


def trim_whitespace(cell: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"btrim({cell}, '{ASCII_SPACE}')"


def is_blank(cell: str) -> str:
    """Check whether the cell is null, empty or whitespace-only."""
    return f"({cell} is null or {trim_whitespace(cell)} = '')"


def parse_number(cell: str) -> str:
    """Parse a decimal string as a double; null if it is malformed or its magnitude is at least ``NUMBER_LIMIT``."""
    value = f"try_cast({cell} as double)"
    # Fast path: most cells are 0/1 flags, which skip the regex.
    return f"""case
        when {cell} = '0' then 0d
        when {cell} = '1' then 1d
        when {cell} rlike r'{_DECIMAL}' and abs({value}) < {NUMBER_LIMIT} then {value}
    end"""


def parse_integer_or_zero(cell: str, integer_type: str) -> str:
    """Parse the cell as an integer, truncating toward zero. Invalid values become 0."""
    return f"cast(coalesce({parse_number(cell)}, 0) as {integer_type})"


def is_date(cell: str) -> str:
    """Check for a valid yyyy-MM-dd date in the supported year range. Invalid values yield false or null."""
    return f"({cell} rlike r'{_ISO_DATE}' and year(try_cast({cell} as date)) between {FIRST_YEAR} and {LAST_YEAR})"


def parse_date(cell: str) -> str:
    """Parse the cell as a date; null if it fails ``is_date``."""
    return f"if({is_date(cell)}, try_cast({cell} as date), null)"


def parse_holiday_code(cell: str) -> str:
    """Return the trimmed holiday code if it is recognized (case-sensitive), otherwise ``NO_HOLIDAY``."""
    code = trim_whitespace(cell)
    return f"if({cell} != '{NO_HOLIDAY}' and {code} in ({to_sql_literals(HOLIDAY_CODES)}), {code}, '{NO_HOLIDAY}')"

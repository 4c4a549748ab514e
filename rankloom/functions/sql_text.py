"""SQL string helpers. Projections over dozens of columns are much faster to build as SQL strings."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite float as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def sql_string_array(values: Iterable[str]) -> str:
    """Format ``values`` as a SQL array of escaped string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "array(" + ", ".join(f"'{value}'" for value in escaped) + ")"

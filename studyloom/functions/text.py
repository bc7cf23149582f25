"""Strict parsing of cell values. Nothing is trimmed or coerced, so `1.0` is not an integer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A[0-9]{1,12}\z"
_NUMBER = r"\A-?[0-9]{1,12}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?\z"
_BOOLEAN = r"(?i)\A(true|false)\z"

NOT_AVAILABLE = "NA"

# Common lowercase aliases for the human genome builds.
BUILD_ALIASES = {
    "hg19": ("hg19", "grch37", "b37", "37"),
    "hg38": ("hg38", "grch38", "b38", "38"),
}


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def not_blank(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return null_as_empty(text) != ""


def has_value(text: Column | str) -> Column:
    """Check that the cell is not null, empty or `NA`."""
    return ~null_as_empty(text).isin("", NOT_AVAILABLE)


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string, which is how keys represent missing cells."""
    return F.coalesce(_to_column(text), F.lit(""))


def blank_as_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.when(_to_column(text) != "", _to_column(text))


def is_number(text: Column | str) -> Column:
    """Check whether the text is a decimal number with an optional exponent."""
    return _to_column(text).rlike(_NUMBER)


def is_boolean(text: Column | str) -> Column:
    """Check whether the text is `true` or `false`, ignoring ASCII case."""
    return _to_column(text).rlike(_BOOLEAN)


def whole_number(text: Column | str) -> Column:
    """Parse 1 to 12 ASCII digits as a bigint, returning null for any other text."""
    return F.when(
        _to_column(text).rlike(_WHOLE_NUMBER), _to_column(text).try_cast("bigint")
    )


def number(text: Column | str) -> Column:
    """Parse a number as a double, returning null for any other text."""
    return F.when(is_number(text), _to_column(text).try_cast("double"))


def normalize_genome_build(text: Column | str) -> Column:
    """Normalize a genome build to its `hg` name. Unknown builds are only trimmed."""
    build = F.trim(text)
    matches = (
        F.when(F.lower(build).isin(*aliases), name)
        for name, aliases in BUILD_ALIASES.items()
    )
    return F.coalesce(*matches, build)


def concat_distinct(value: Column | str, separator: str = ";") -> Column:
    """Aggregate a group's distinct values into a sorted, delimited string (empty if none)."""
    return F.array_join(F.sort_array(F.collect_set(value)), separator)

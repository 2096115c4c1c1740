"""Parse the movie name and release year from titles such as ``Harbour Lights, The (1987)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
# The lookbehind keeps matching linear-time on titles with long runs of internal whitespace.
_TRAILING_SPACE = rf"(?<!{_SPACE}){_SPACE}++\z"
_TRAILING_PARENS = r" \([0-9 -]*+\)\z"
_TRAILING_YEAR = rf" \( *+([0-9]{{1,4}}) *+(?:-[0-9 -]*+)?\){_SPACE}*+\z"


def movie_name(title: str = "title") -> Column:
    """Trim the title and remove any trailing parentheses containing only digits, spaces and hyphens."""
    trimmed = F.regexp_replace(_strip_leading_whitespace(title), _TRAILING_SPACE, "")
    return F.regexp_replace(trimmed, _TRAILING_PARENS, "")


def release_year(title: str = "title") -> Column:
    """Extract the year (or start of a year range) from the trimmed title's trailing parentheses; null if absent."""
    return F.regexp_extract(
        _strip_leading_whitespace(title), _TRAILING_YEAR, 1
    ).try_cast("int")


def _strip_leading_whitespace(title: str) -> Column:
    """Strip leading whitespace, including the tabs and other Unicode whitespace that Spark's ``ltrim`` keeps."""
    return F.regexp_replace(title, rf"\A{_SPACE}++", "")

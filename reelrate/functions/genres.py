"""Column expressions for parsing pipe-delimited genre strings such as ``Comedy|Romance``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalogue's placeholder for a movie without genres.
NO_GENRES = "(no genres listed)"
# The genres that get an indicator column by default.
FLAGGED_GENRES = ("Drama", "Comedy", "Romance", "Thriller")


def clean_genres(genres: str = "genres") -> Column:
    """Replace the no-genres placeholder with null, leaving other values unchanged."""
    return F.nullif(F.col(genres), F.lit(NO_GENRES))


def split_genres(genres: Column | str = "genres") -> Column:
    """Split the genre string on ``|``, preserving empty and duplicate tokens."""
    return F.split(genres, r"\|")


def genre_set(genres: str = "genres") -> Column:
    """Return a movie's distinct, non-empty genres as an array, or null if it has no genres."""
    return F.array_distinct(F.array_remove(split_genres(clean_genres(genres)), ""))


def genre_indicators(
    names: Sequence[str] = FLAGGED_GENRES, genres: str = "genres"
) -> dict[str, Column]:
    """Return a 0/1 column per genre, keyed by lowercase name, using a case-sensitive substring match."""
    return {
        name.lower(): F.when(F.col(genres).contains(name), 1).otherwise(0)
        for name in names
    }

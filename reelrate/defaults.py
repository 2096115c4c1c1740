"""Standard model definitions and default settings shared across jobs."""

from fractions import Fraction

# Key columns, in the order their effects are fitted.
MOVIE = ("movie_id",)
USER = ("user_id",)
MOVIE_USER = ("movie_id", "user_id")
MOVIE_USER_AGE = ("movie_id", "user_id", "age")
MOVIE_USER_WEEK_GENRES = ("movie_id", "user_id", "rating_week", "genres")

# When genres come from the catalogue, a known movie implies known genres, so these keys cover all four.
MOVIE_USER_WEEK = ("movie_id", "user_id", "rating_week")

# Ordinal keys: a level unseen in training falls back to the effect of the nearest level.
NEAREST_KEYS = ("age",)

# Regularization penalties for multi-effect models and the movie-only model, and the grids for tuning them.
PENALTY = 5.5
MOVIE_PENALTY = 3.0
PENALTY_GRID = tuple(step / 4 for step in range(41))
FINE_PENALTY_GRID = tuple(step / 20 for step in range(201))

# A model's RMSE, in stars, must be below this threshold.
TARGET_RMSE = 0.87

# Sampling fraction and seed for the validation split, and for the test split of the stored joined table.
VALIDATION_FRACTION = Fraction(1, 10)
VALIDATION_SEED = 1
TEST_FRACTION = Fraction(1, 5)
TEST_SEED = 755
# Columns hashed with MD5 for deterministic splits that must be reproducible in other tools.
HASHED_COLUMNS = ("user_id", "movie_id", "rated_at")

_KEY_LABELS = {"movie_id": "movie", "user_id": "user", "rating_week": "week"}


def term_name(key: str) -> str:
    """Return the display name used in reports for a key column's effect."""
    return _KEY_LABELS.get(key, key)


def get_model_name(keys: tuple[str, ...]) -> str:
    """Return the display name used in reports for the model with these keys, such as "movie+user"."""
    return "+".join(map(term_name, keys)) or "mean"

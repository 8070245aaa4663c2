"""Column expressions shared by operators: titles, genres, hashing, JSON
feedback fields, timestamps and vectors.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from reelspark.functions.genres import (
    NO_GENRE_ALIASES,
    NO_GENRE_PLACEHOLDER,
    genre_pieces,
    genres_match,
    split_genres_exact,
)
from reelspark.functions.hashing import hash_bucket
from reelspark.functions.titles import clean_title, first_year, year_at_end
from reelspark.functions.vectors import dot, l2_norm, unit_vector

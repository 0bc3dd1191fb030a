"""Readers and writers: Parquet tables, '::'-delimited lines and tab-separated text output."""

from quarry.sources.tables import read_table
from quarry.sources.delimited import (
    USER_FIELDS,
    MOVIE_FIELDS,
    RATING_FIELDS,
    parse_users,
    parse_movies,
    parse_ratings,
    dat_rejects,
    read_dat_lines,
)
from quarry.sources.textsink import write_tab_separated

__all__ = [
    "read_table",
    "USER_FIELDS",
    "MOVIE_FIELDS",
    "RATING_FIELDS",
    "parse_users",
    "parse_movies",
    "parse_ratings",
    "dat_rejects",
    "read_dat_lines",
    "write_tab_separated",
]

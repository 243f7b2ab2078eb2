"""Column expressions for parsing, encoding and decoding file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    url_decode,
)

# The characters that are percent-encoded in a stored file_path. '%' has to be encoded first.
_PATH_ESCAPES = {"%": "%25", " ": "%20", "?": "%3F"}


def is_hidden(file_path: Column) -> Column:
    """Check whether the name of the file or any parent folder starts with '.' or '_'."""
    prefixed_path = concat(lit("/"), file_path)
    return prefixed_path.contains("/.") | prefixed_path.contains("/_")


def filename(file_path: Column) -> Column:
    """Return the filename used in the history table: the basename with only spaces decoded."""
    return replace(substring_index(file_path, "/", -1), lit("%20"), lit(" "))


def page_name(file_path: Column) -> Column:
    """Return the lowercase filename without '.md', which links and tags use to reference a note."""
    return regexp_replace(lower(filename(file_path)), r"\.md\z", "")


def folder_name(root_path: Column) -> Column:
    """Return the last component of a folder path, ignoring trailing slashes."""
    return substring_index(rtrim(root_path, lit("/")), "/", -1)


def encode_path(path: Column) -> Column:
    """Percent-encode a filesystem path to the format stored in the file table."""
    for character, escape in _PATH_ESCAPES.items():
        path = replace(path, lit(character), lit(escape))
    return path


def decode_path(file_path: Column) -> Column:
    """Percent-decode a stored path, preserving '+'. A malformed escape raises an error."""
    return url_decode(replace(file_path, lit("+"), lit("%2B")))

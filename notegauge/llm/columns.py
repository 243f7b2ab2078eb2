"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    split,
    struct,
    transform,
    xxhash64,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Replace null with '' and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(text))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(text_or_empty(text), f"[{WHITE_SPACE}]"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced.

    A named column does not guarantee this: the optimizer may inline its expression into a filter
    or a lambda, where it would be re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def row_as_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack the row into a struct to avoid name collisions with an operator's temporary columns."""
    names = [name for name in df.columns if name.lower() not in exclude]
    return struct(*[col("`" + name.replace("`", "``") + "`") for name in names])


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns of the same name."""
    field_names = df.select(struct_col.alias("fields")).schema["fields"].dataType.names
    nested_df = df.select(
        row_as_struct(df, *field_names).alias("row"), struct_col.alias("fields")
    )
    return nested_df.select("row.*", "fields.*")


def _nullable(value: Column) -> Column:
    return nullif(value, lit(None))


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Return a key that identifies documents and sorts them by id (nulls last), then text hash.

    Rows with the same id and text are the same document. The fields are nullable to match the
    stored schema; otherwise a join with stored keys would cast this key and add a shuffle.
    """
    return struct(
        _nullable(isnull(doc_id)).alias("unnumbered"),
        _nullable(col(doc_id)).alias("doc_id"),
        _nullable(xxhash64(text_or_empty(text))).alias("text_hash"),
    )

"""Column expressions for documents, and helpers for joining results back to their input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(*columns: str) -> Column:
    """Build a key from id, text and `columns` that identifies a row despite null or duplicate ids."""
    content_hash = F.xxhash64(
        *(part for name in ("text", *columns) for part in (name, F.isnull(name)))
    )
    return F.struct(content_hash.alias("content"), "doc_id").alias("row_key")


def wrap_docs(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a `doc` struct alongside the helper `columns` to avoid name collisions."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def unwrap_docs(wrapped_docs: DataFrame, new_text_col: str | None = None) -> DataFrame:
    """Flatten the `doc` struct, updating `text` and `n_chars` where `new_text_col` is not null."""
    doc = F.col("doc")
    if new_text_col:
        updates = {"text": F.col(new_text_col), "n_chars": F.length(new_text_col)}
        for field in wrapped_docs.schema["doc"].dataType:
            if field.name in updates:
                new_value = updates[field.name].cast(field.dataType)
                doc = doc.withField(
                    field.name, F.coalesce(new_value, f"doc.{field.name}")
                )
    return wrapped_docs.select(doc.alias("doc")).select("doc.*")

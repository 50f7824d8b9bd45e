"""Conventions shared by the corpus operators: words, and what identifies a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def text_of(docs: DataFrame, text: str = "text") -> Column:
    """The text, with NULL taken as empty."""
    return F.coalesce(docs[text].cast("string"), F.lit(""))


def row_key(docs: DataFrame, key: str = "doc_id", text: str = "text") -> list[Column]:
    """Columns ``key`` and ``text_hash``: the id alone may be NULL or repeated.
    Rows equal in both are copies of one row and are always treated alike."""
    return [docs[key].alias("key"), F.xxhash64(text_of(docs, text)).alias("text_hash")]


def match_rows(docs: DataFrame, found: DataFrame, how: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Join ``docs`` with ``found``, whose ``key`` and ``text_hash`` came from
    ``row_key``. With ``how`` "left", the other columns of ``found`` are added."""
    same = docs[key].eqNullSafe(found["key"]) & (F.xxhash64(text_of(docs, text)) == found["text_hash"])
    joined = docs.join(found, same, how)
    return joined.drop(found["key"], found["text_hash"]) if how == "left" else joined

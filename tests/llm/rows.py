"""Small tables for the corpus tests, with rows that real crawls have and clean samples lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Made up for the tests: nulls, white space, ties, odd characters, repeated rows and a long text.
TEXTS = [
    None, "", " ", "\n\n", "  two  spaces \t and a tab ", "İstanbul ŁÓDŹ ﬁne Å Å", "😀 emoji‍ and ▁ marks ▁▁",
    "\x00 null byte", "a b　c\r\nd", "<s> </s> <unk> <0x41>", "one two three four five", "one two three four five",
    "one two three four", "ONE two  three four FIVE", "1234567", "word " * 30_000, "x" * 20_000,
]


def documents(spark: SparkSession, texts: list, **same) -> DataFrame:
    """One document per text, with ids from 0."""
    row = lambda i, t: (i, t, same.get("lang", "en"), same.get("source", f"site{i % 5}"), len(t or ""))
    return spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], SCHEMA)


def awkward(docs: DataFrame) -> DataFrame:
    """The same documents with extra columns whose names operators might use themselves."""
    names = ["id", "n", "spans", "ids", "score", "key", "size", "band", "component_id", "kept", "a.b", "line", "t", "pos",
             "cut_text", "cut_keys", "leaked", "text_key"]
    for name in names:
        docs = docs.selectExpr("*", f"'other' as `{name}`")
    return docs

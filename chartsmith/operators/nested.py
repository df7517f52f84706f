"""Decode JSON text columns and flatten nested arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartsmith.contract import CORRUPT_FIELD


def parse_json(body: Column, schema: T.StructType) -> Column:
    """Decode JSON text against ``schema`` in permissive mode.

    ``schema`` must contain a string field named ``_corrupt``: it receives the raw
    text when the document is not valid JSON or when some value does not fit its
    declared type.  Values that do not fit become NULL while the rest of the
    document is kept, so one mistyped number does not discard its neighbours.
    """
    return F.from_json(body, schema, {"columnNameOfCorruptRecord": CORRUPT_FIELD,
                                      "mode": "PERMISSIVE"})


def with_decoded(df: DataFrame, decoded: Column, name: str) -> DataFrame:
    """Add ``decoded`` (typically a ``from_json``) as column ``name``, evaluated once per row.

    The optimizer would otherwise inline the decoding into every later field access
    and prune each copy to its own field, decoding the same text once per field.
    Emitting the value through a one-row generator makes it a real column that
    later projections and pushed-down filters read instead of recomputing.
    """
    return df.select("*", F.explode(F.array(decoded)).alias(name))


DOCUMENT = "document"
CHECKSUM = "checksum of the whole text"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _closed_by_checksum(text: Column, schema: T.StructType | T.StringType) -> Column:
    """The text and a checksum of it, decoded as the two elements of an array in an object.

    Anything but one whole JSON value moves the checksum from the second place or makes the
    text invalid: a text cannot hold its own checksum.
    """
    checksum = F.xxhash64(text).cast("string")
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(CHECKSUM, T.StringType())])
        checksum = F.concat(F.lit(f'{{"{CHECKSUM}":"'), checksum, F.lit('"}'))
    else:
        checksum = F.concat(F.lit('"'), checksum, F.lit('"'))
    enclosing = T.StructType([T.StructField(DOCUMENT, T.ArrayType(schema)), T.StructField(CORRUPT_FIELD, T.StringType())])
    whole = F.concat(F.lit(f'{{"{DOCUMENT}":['), text, F.lit(","), checksum, F.lit("]}"))
    return F.from_json(whole, enclosing, {"columnNameOfCorruptRecord": CORRUPT_FIELD,
                                          "mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def _is_whole(parsed: Column, text: Column, schema: T.StructType | T.StringType) -> Column:
    """Whether ``_closed_by_checksum`` found exactly one valid value."""
    last = F.get(parsed.getField(DOCUMENT), F.lit(1))
    checksum = last.getField(CHECKSUM) if isinstance(schema, T.StructType) else last
    return (F.size(parsed.getField(DOCUMENT)) == 2) & (checksum == F.xxhash64(text).cast("string"))


def with_document(df: DataFrame, text: str, schema: T.StructType, document_col: str) -> DataFrame:
    """Decode the JSON text in column ``text`` once as column ``document_col``.

    The document is NULL when the text is not exactly one valid JSON value: trailing text,
    surplus brackets and further values are not ignored.  Values that do not fit ``schema``
    are NULL, and then the new column ``_misfit`` is true.
    """
    df = with_decoded(df, _closed_by_checksum(F.col(text), schema), "_parsed")
    document = F.get(F.col("_parsed").getField(DOCUMENT), F.lit(0))
    return (df.withColumn(document_col, F.when(_is_whole(F.col("_parsed"), F.col(text), schema), document))
            .withColumn("_misfit", F.col("_parsed").getField(CORRUPT_FIELD).isNotNull()).drop("_parsed"))


def with_elements(df: DataFrame, text: str, array_field: str, element: T.StructType,
                  elements_col: str, outcome_col: str) -> DataFrame:
    """Decode the array ``array_field`` of the JSON object in column ``text``.

    Adds the typed elements (NULL without a readable array) and the outcome:

    * ``malformed`` - NULL or not exactly one valid JSON value;
    * ``no_array``  - valid JSON without the expected array;
    * ``bad_value`` - the array is there but some value has the wrong type or overflows;
    * ``ok``        - everything fits the schema.

    A text that fits is decoded once.  An element that is no object makes the typed array
    unreadable as a whole; only then is the text read again, each element on its own, so
    that the odd one becomes an element of NULLs and its neighbours are kept.
    """
    def holding(kind: T.DataType) -> T.StructType:
        return T.StructType([T.StructField(array_field, T.ArrayType(kind))])

    def again(kind: T.StructType | T.StringType, use: Callable[[Column], Column]) -> Column:
        return bound(_closed_by_checksum(F.col(text), kind), lambda parsed: F.when(_is_whole(parsed, F.col(text), kind), use(parsed)))

    df = with_document(df, text, holding(element), "_document")
    typed = F.col("_document").getField(array_field)
    # NULL for all texts that fit, so only odd ones are read again.
    single = F.when(typed.isNull() & F.col("_misfit"), again(holding(T.StringType()), lambda parsed: F.transform(
        parsed.getField(DOCUMENT)[0].getField(array_field), lambda e: F.from_json(e, element))))
    is_json = again(T.StringType(), lambda _: F.lit(True))
    outcome = (F.when(F.col(text).isNull(), "malformed")
               .when(typed.isNotNull(), F.when(F.col("_misfit"), "bad_value").otherwise("ok"))
               .when(single.isNotNull(), "bad_value")
               .when(F.col("_document").isNotNull() | is_json, "no_array")
               .otherwise("malformed"))
    return (df.withColumn(outcome_col, outcome).withColumn(elements_col, F.coalesce(typed, single))
            .drop("_document", "_misfit"))


def flatten_records(df: DataFrame, array_col: str | Column, pos_col: str = "pos",
                    item_col: str = "item") -> DataFrame:
    """One row per array element with its 0-based position; the other columns repeat.

    Order and duplicates inside the array are kept; an empty or NULL array gives no rows.
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    others = [c for c in df.columns if c != array_col]
    return df.select(*others, F.posexplode(arr).alias(pos_col, item_col))


def project_paths(df: DataFrame, paths: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """Pick nested values by path into flat, named columns."""
    return df.select(*(keep or []), *[c.alias(name) for name, c in paths.items()])


def conform_schema(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Bind columns to ``schema`` by position, renaming and casting them.

    A value that does not fit its type becomes NULL (``try_cast``), and nullability
    is not enforced here: the column checks report NULLs in required fields.
    """
    target = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    renamed = df.toDF(*target.names)
    return renamed.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target.fields])

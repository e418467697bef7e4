"""JSON decoding of landed response bodies, always under a declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unwrap(text: Column | str) -> Column:
    """Undo a second JSON encoding: a body that is a JSON string is replaced by
    the text it holds; any other body is returned unchanged."""
    c = _col(text)
    return F.when(F.ltrim(c).startswith(F.lit('"')), F.get_json_object(c, "$")).otherwise(c)


#: Closes the list that a text is decoded in. No text can hold it, as every session has its own.
_END = uuid.uuid4().hex


def decode(text: Column | str, schema: T.StructType) -> Column:
    """The text as a struct if it is one JSON object and nothing else, or null.

    A field of the wrong JSON type decodes to null while its siblings keep
    their values; "NaN" is text, not a number. The text is parsed once, as the
    first of two list entries, so anything after the object keeps the second from
    being found. The struct has one more field, `_end`, which means nothing.
    """
    entry = T.StructType([*schema.fields, T.StructField("_end", T.StringType())])
    entries = F.from_json(F.concat(F.lit("["), _col(text), F.lit(f',{{"_end":"{_END}"}}]')), T.ArrayType(entry),
                          {"allowNonNumericNumbers": "false"})
    alone = F.transform(F.array(entries), lambda e: F.when(
        (F.size(e) == 2) & (F.get(e, F.lit(1)).getField("_end") == _END), F.get(e, F.lit(0))))
    return F.get(alone, F.lit(0))


def text_value(value: Column) -> Column:
    """A VARIANT field's text, or null if it holds anything but a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def first_condition(weather: Column | str) -> Column:
    """The first entry of a `weather` array, or null when it is empty or absent."""
    return F.get(_col(weather), 0)


def rain_or_zero(rain_3h: Column | str) -> Column:
    """Rain in mm over the slot; 0.0 when the payload had no `rain` or no `3h`."""
    return F.coalesce(_col(rain_3h), F.lit(0.0))

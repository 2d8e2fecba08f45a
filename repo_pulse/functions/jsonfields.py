"""JSON payload access that keeps 'absent' apart from 'null'.

A payload is parsed once into ``map<string,string>``: the map's keys tell which fields are
present, and each value is the field's raw text (NULL for a JSON null, the text of a number,
the unescaped content of a string). Typed values are then taken with ``try_cast``, so a value
of the wrong type shows up as a failed cast instead of silently becoming NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MARK = "end of text"


def _whole(text: Column, kind: str, mark: str, is_mark: Callable[[Column], Column]) -> Column:
    """Parse the whole of ``text`` as one JSON value of type ``kind``; NULL if anything follows it.

    Spark's parser stops after the first value. Here that is an array of the text and a mark after
    it, so whatever closes the array early, or adds to it, leaves the mark out of second place.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f",{mark}]")), f"array<{kind}>", STRICT)
    return F.element_at(F.transform(F.array(pair), lambda v: F.when(
        (F.size(v) == 2) & is_mark(F.get(v, 1)), F.get(v, 0))), 1)


def parse_object(text: Column) -> Column:
    """Parse JSON text into a map; NULL unless the text is one JSON object and nothing else."""
    return _whole(text, "map<string,string>", f'{{"{MARK}":0}}',
                  lambda v: F.map_contains_key(v, F.lit(MARK)))


def parse_array(text: Column) -> Column:
    """The elements of a JSON array as JSON text; NULL unless the text is one array."""
    return _whole(text, "array<string>", f'["{MARK}"]', lambda v: F.get(v, 0) == MARK)


def parse_array_of_objects(text: Column, most: int) -> Column:
    """The first ``most`` elements of a JSON array as maps; NULL unless all of them are objects.
    Elements beyond that are not looked at."""
    objects = F.transform(F.slice(parse_array(text), 1, most), parse_object)
    return F.element_at(F.transform(F.array(objects), lambda o: F.when(
        F.forall(o, lambda e: e.isNotNull()), o)), 1)


def has(obj: Column, key: str) -> Column:
    """True when ``key`` is present in the parsed object, whatever its value."""
    return F.map_contains_key(obj, F.lit(key))


def raw(obj: Column, key: str) -> Column:
    """Raw text of ``key``: NULL when absent or JSON null."""
    return F.try_element_at(obj, F.lit(key))


def as_long(obj: Column, key: str) -> Column:
    return raw(obj, key).try_cast("bigint")


def as_int(obj: Column, key: str) -> Column:
    return raw(obj, key).try_cast("int")


def is_int_or_null(obj: Column, key: str) -> Column:
    """The value is a JSON null or text that is a valid 32-bit integer."""
    value = raw(obj, key)
    return value.isNull() | value.try_cast("int").isNotNull()


def utc_text_to_timestamp(text: Column) -> Column:
    """ISO-8601 UTC text such as ``2024-03-01T23:30:00Z`` as a zone-less timestamp.

    The wall-clock time is kept as written, independent of the session time zone. Text that is not
    a timestamp, or lacks the month or the day, gives NULL.
    """
    return F.when(text.rlike(r"^\s*\d+-\d+-\d"), text.try_cast("timestamp_ntz"))


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)

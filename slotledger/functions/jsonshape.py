"""JSON text parsed once into a VARIANT and inspected by shape.

``try_parse_json`` is Spark's JSON reader for semi-structured data. By itself it accepts
trailing text after the first value, so a text is parsed as an element of a longer array. It
rejects repeated object keys, ``NaN`` literals and texts above 128 MiB. Whole files are
therefore read with ``is_one_value`` and tagged scalars instead, and objects that repeat a key
with ``members``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A struct with one made-up field: casting a VARIANT to it succeeds for any JSON
# object (missing fields become NULL) and fails, giving NULL, for everything else.
_ANY_OBJECT = "struct<__object_probe__:string>"


# A double-quoted string, escapes included; the possessive parts keep long texts off the stack.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_AFTER_REST = rf'\G((?:[^"\d-]++|{_STRING})*+)(-?\d[\d.eE+-]*+)'


def is_one_value(s: Column) -> Column:
    """True when text ``s`` is exactly one JSON value, of any size; NULL for NULL text."""
    # Text after the value breaks one of the two wrappings, or adds an element to the first.
    wrapped = [F.concat(F.lit("["), s, F.lit("]")), F.concat(F.lit('[{"v":'), s, F.lit("}]"))]
    alone = [F.coalesce(F.json_array_length(w) == 1, F.lit(False)) for w in wrapped]
    # Spark also reads single-quoted strings, which are not JSON.
    double_quoted = ~s.contains("'") | ~F.regexp_replace(s, F.lit(_STRING), F.lit("")).contains("'")
    return alone[0] & alone[1] & double_quoted


def parse(text: Column | str) -> Column:
    """VARIANT of ``text``; SQL NULL when ``text`` is NULL, not valid JSON or repeats a key in an object."""
    return read_parsed(text, field)


def read_parsed(text: Column | str, read: Callable[[Column, str], Column]) -> Column:
    """``read(v, path)`` of the parsed ``text``, which lies at ``path`` in ``v``; NULL where ``parse`` is.

    ``parse`` builds the whole value a second time, to take it out of ``v``. Reading a few fields
    in place saves that.
    """
    s = F.col(text) if isinstance(text, str) else text
    # Only one whole value leaves its own hash as the second and last element.
    mark = F.xxhash64(s)
    pair = F.try_parse_json(F.concat(F.lit("["), s, F.lit(","), mark.cast("string"), F.lit("]")))

    def first_alone(v: Column) -> Column:
        alone = (F.try_variant_get(v, "$[1]", "bigint") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(alone, read(v, "$[0]"))

    # As a list of one, the pair is parsed once and read three times.
    return F.get(F.transform(F.array(pair), first_alone), 0)


def members(s: Column) -> Column:
    """Names and values of a JSON object as (key, value) texts; NULL for other values.

    Unlike a VARIANT this holds objects that repeat a key. A value that is no text is JSON.
    """
    return F.when(F.ltrim(s).startswith("{"), F.map_entries(F.from_json(s, "map<string,string>")))


def last_member(entries: Column, key: str) -> Column:
    """The (key, value) of ``members`` that counts for ``key``, which is its last; NULL when absent."""
    named = F.filter(entries, lambda e: e.getField("key") == key)
    return F.get(named, F.size(named) - 1)


def tag_scalars(s: Column) -> Column:
    """JSON text ``s`` with every string written as ``"S..."`` and every number as ``"N..."``.

    Spark's JSON reader re-spells numbers and cannot tell the text ``"1"`` from the number.
    In the tagged text both survive reading; ``untagged`` and ``scalar_text`` undo it.
    """
    strings = F.regexp_replace(s, F.lit(rf'"((?:[^"\\]++|\\.)*+)"'), F.lit('"S$1"'))
    return F.regexp_replace(strings, F.lit(_NUMBER_AFTER_REST), F.lit('$1"N$2"'))


def untagged(s: Column) -> Column:
    """The JSON text that ``tag_scalars`` tagged, after any reading and writing of it."""
    # Quotes inside a string follow a backslash, so only opening quotes match.
    numbers = F.regexp_replace(s, F.lit(r'(?<!\\)"N([\d.eE+-]+)"'), F.lit("$1"))
    return F.regexp_replace(numbers, F.lit(r'(?<!\\)"S'), F.lit('"'))


def scalar_text(s: Column) -> Column:
    """A tagged value as text: a string unquoted, a number as written, anything else as JSON."""
    return F.when(s.startswith("S") | s.startswith("N"), F.substr(s, F.lit(2))).otherwise(untagged(s))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL NULL when absent, a VARIANT null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column, path: str = "$") -> Column:
    """True when ``v`` holds a JSON object at ``path``, False for other values, NULL-safe."""
    return F.try_variant_get(v, path, _ANY_OBJECT).isNotNull()


def as_array(v: Column) -> Column:
    """``ARRAY<VARIANT>`` when ``v`` holds a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_json_string(v: Column) -> Column:
    """True when ``v`` holds a JSON string (not a number, object or null)."""
    return F.schema_of_variant(v) == F.lit("STRING")


def text_at(v: Column, path: str) -> Column:
    """Scalar at ``path`` as text: a string unquoted, a number as its digits."""
    return F.try_variant_get(v, path, "string")


def present_but_not_object(v: Column, path: str) -> Column:
    """True when key ``path`` exists and holds anything but an object (JSON null too)."""
    return ~is_object(v, path) & field(v, path).isNotNull()

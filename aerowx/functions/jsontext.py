"""JSON text helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(payload: Column) -> Column:
    """Bytes read as UTF-8 text; NULL when the bytes are not valid UTF-8.

    A plain cast would keep invalid bytes and later render them as replacement
    characters, and ``decode`` raises on them, so the cast is validated.
    """
    return F.try_validate_utf8(payload.cast("string"))


#: Options for ``from_json``: numbers and quotes as the JSON standard has them.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


#: Follows a text that is checked, in an element of its own. No feed sends it.
_END = "end of the checked text 6f1c1d0e5b9a4c0f"


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one well-formed JSON object, False otherwise (never NULL).

    The text is read as the first element of an array of two. Text after the object, a second object
    or a closing bracket would change the number of elements or hide the second one. ``from_json`` alone
    would turn malformed text and other JSON values into a row of NULL fields indistinguishable from ``{}``.
    Only the field of the second element is asked for, so the parser skips through the object and copies nothing.
    """
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"checked":"{_END}"}}]')), "array<struct<checked:string>>", STRICT_JSON)
    # Bound to a name inside a lambda, the elements are parsed once for both questions.
    ends = F.exists(F.array(whole), lambda w: (F.size(w) == 2) & (F.get(w, F.lit(1))["checked"] == _END))
    return F.coalesce(text.rlike(r"\A\s*\{") & ends, F.lit(False))


#: Precedes a number that was put in quotes and is to lose them again. No feed sends it.
NUMBER_MARK = "number as written 6f1c1d0e5b9a4c0f "


def quote_numbers(text: Column, keys: Iterable[str], mark: str = "") -> Column:
    """A JSON object with the numbers under these keys in quotes, so that reading them as text keeps 1.50 and 1e3.

    Quotes inside a JSON string are escaped, so a key between plain quotes and before a colon is one. Keys are
    found at any depth, but not if their letters are written as escapes.
    """
    keys = sorted(keys)
    # A pattern that begins with the quote and the keys' first letters gives up most places of a text at once.
    first = "".join(sorted({k[0] for k in keys}))
    key = rf'("(?=[{first}])(?<!\\")(?:{"|".join(keys)})"\s*+:\s*+)'
    return F.regexp_replace(text, key + "(-?[0-9][0-9.eE+-]*+)", f'$1"{mark}$2"')


def unmark_numbers(field: Column) -> Column:
    """The text of a field, with numbers that were quoted and marked as they stood, also inside objects."""
    return F.regexp_replace(field, f'"?{NUMBER_MARK}([^"]*+)"?', "$1")

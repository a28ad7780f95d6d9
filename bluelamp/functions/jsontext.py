"""JSON helpers: strict documents, legacy (Python-dict) documents, and JavaScript-style truthiness.

Spark's JSON functions stop after the first value and ignore the rest of the text. Here a text only
counts when it holds exactly one value: it is read as the first member of an array whose second and
last member is the text's own hash, which nothing inside the text can imitate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A legacy line is Python 2 dict text: single-quoted strings, each opening quote optionally
# prefixed by ``u``. Dropping the prefix where a string may start leaves text Spark's JSON
# reader accepts with single quotes allowed; the key's own last letter is never touched.
_LEGACY_PREFIX = r"(?<=[\{\[,:]|^)(\s*)u'"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LENIENT = {"allowSingleQuotes": "true"}

# A number, true or false outside quotes, after any strings and punctuation; never an object's key.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_BARE_SCALAR = rf'(?s)\G((?:[^"0-9tf-]++|{_STRING})*+)({_NUMBER}|true|false)(?!\s*:)'
# Begins the string that stands for such a scalar while an object is read.
_BARE = "\u0001"


def _only_value(text: Column, element: str, opening: str, closing: str, mark_of, options: dict, then=None) -> Column:
    """``text`` as a value of type ``element`` (or ``then`` of it); null unless it is one well-formed value."""
    mark = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit("," + opening), mark, F.lit(closing + "]"))

    def checked(members: Column) -> Column:
        single = (F.size(members) == 2) & (mark_of(F.get(members, 1)) == mark)
        return F.when(single, then(F.get(members, 0)) if then else F.get(members, 0))

    # The lambda binds the parsed members, so that the text is parsed once however often they are used.
    return F.get(F.transform(F.array(F.from_json(wrapped, f"array<{element}>", options)), checked), 0)


def _object(text: Column, options: dict) -> Column:
    return _only_value(text, "map<string,string>", '{"":"', '"}', lambda m: m.getItem(""), options)


def legacy_to_json_text(line: Column) -> Column:
    """Remove the ``u`` prefix before single-quoted strings of a Python-dict line."""
    return F.regexp_replace(line, _LEGACY_PREFIX, "$1'")


def parses_as_json(text: Column) -> Column:
    """True when the text is one well-formed JSON value (strict: double quotes only)."""
    return _only_value(text, "string", '"', '"', lambda m: m, STRICT, then=lambda _: F.lit(True)).isNotNull()


def parses_as_legacy(text: Column) -> Column:
    """True when the text is a Python-dict object (single quotes, optional ``u`` prefixes)."""
    return _object(legacy_to_json_text(text), LENIENT).isNotNull()


def parse_document(text: Column, schema: str) -> Column:
    """Parse a JSON or legacy Python-dict document with ``schema``; null if neither form parses."""
    return F.when(parses_as_json(text), F.from_json(text, schema, STRICT)).when(
        parses_as_legacy(text), F.from_json(legacy_to_json_text(text), schema, LENIENT)
    )


def array_of_objects(text: Column) -> Column:
    """The elements of a JSON array as key -> text maps, null for an element that is not an object;
    null unless the text is exactly one array.

    Arrays of objects are read in one go. Any other element makes Spark give up the whole array, so
    then the elements are read as texts first and parsed one by one.
    """
    objects = _only_value(
        text, "array<map<string,string>>", '[{"":"', '"}]', lambda m: F.get(m, 0).getItem(""), STRICT
    )
    texts = _only_value(text, "array<string>", '["', '"]', lambda m: F.get(m, 0), STRICT)
    return F.coalesce(objects, F.transform(texts, lambda e: F.from_json(e, "map<string,string>", STRICT)))


def object_fields(text: Column) -> Column:
    """The fields of a JSON object for ``field_as_text``, ``field_truthy`` and ``field_number``; null
    unless the text is exactly one object.

    Numbers and booleans are quoted and marked first, which keeps them apart from strings and keeps a
    number's own text (``1.50`` stays ``1.50``).
    """
    return _object(F.regexp_replace(text, _BARE_SCALAR, '$1"\\\\u0001$2"'), STRICT)


def _raw_field(fields: Column, field: str) -> Column:
    """The last value sent for ``field``, as JavaScript reads repeated keys; null when absent or null."""
    same = F.filter(F.map_entries(fields), lambda e: e.getField("key") == field)
    return F.get(same, F.size(same) - 1).getField("value")


def field_as_text(fields: Column, field: str) -> Column:
    """A string as it is, anything else as its JSON text; null for JSON null or an absent field."""
    nested = F.regexp_replace(_raw_field(fields, field), r'"\\u0001([^"]*)"', "$1")
    return F.regexp_replace(nested, f"^{_BARE}", "")


def field_number(fields: Column, field: str) -> Column:
    """A field sent as a JSON number, as a double; null for anything else."""
    raw = _raw_field(fields, field)
    return F.when(raw.startswith(_BARE), F.substring(raw, 2, 400).try_cast("double"))


def field_truthy(fields: Column, field: str) -> Column:
    """JavaScript truthiness: absent, null, false, the number 0 and "" fail; anything else passes,
    including the text "0", a blank " " and non-zero numbers."""
    raw = _raw_field(fields, field)
    falsy = raw.isNull() | raw.isin("", f"{_BARE}false") | (F.coalesce(field_number(fields, field), F.lit(1.0)) == 0)
    return ~falsy

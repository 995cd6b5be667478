"""JSON column functions that keep payload text exactly as received.

Spark's ``from_json`` renders a bare JSON number through a double when the
target field is a string (``0.000`` becomes ``0.0``), and so do
``get_json_object`` and ``variant_get``. Archives and keyed tables must keep
the sender's text, so bare numbers in value position are quoted first, in
one JVM-side regular-expression pass that consumes whole string tokens and
therefore never touches text inside strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON string token; unrolled so long strings do not deepen the regex stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A JSON number token.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Every string token, optionally followed by ``: <number>`` ending the member.
_MEMBER = "(" + _STRING + r")(?:(\s*:\s*)(" + _NUMBER + r")(?=\s*[,}]))?"
# A closing quote, a colon and the start of a number: a member may hold a bare number.
_BARE_HINT = r'"\s*:\s*-?[0-9]'
# Marker around numbers; a raw control character never occurs in valid JSON.
_MARK = "\u0001"
# Any string or number token, and how a number looks once it is kept as marked text.
_TOKEN = "(" + _STRING + ")|(" + _NUMBER + ")"
_OPEN, _CLOSE, _KEPT = "\u0001", "\u0002", "\ue000"
# Member of an object put behind a payload: it is only read if the payload ends where its text does.
_END = "$end$"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def quote_bare_numbers(text: Column) -> Column:
    """Rewrite ``"k": 1.50`` as ``"k": "1.50"`` for every object member.

    Each match is a string token; when it is followed by a colon and a
    number the number is wrapped in markers, otherwise two adjacent markers
    are emitted and removed again.
    """
    marked = F.regexp_replace(text, F.lit(_MEMBER), F.lit("$1$2" + _MARK + "$3" + _MARK))
    unmarked = F.replace(marked, F.lit(_MARK + _MARK), F.lit(""))
    quoted = F.replace(unmarked, F.lit(_MARK), F.lit('"'))
    # Payloads whose members are all quoted skip the rewrite: a quick search
    # for a key followed by a number decides.
    return F.when(F.regexp_like(text, F.lit(_BARE_HINT)), quoted).otherwise(text)


def _whole_object(text: Column, schema) -> Column:
    """``text`` parsed as one JSON object and nothing else, or NULL."""
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    both = T.ArrayType(T.StructType([*fields.fields, T.StructField(_END, T.StringType())]))
    rows = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), both, _STRICT)
    # The parse stands once in the expression, so it runs once per row.
    alone = F.filter(F.array(rows), lambda r: (F.size(r) == 2) & (F.get(r, F.lit(1)).getField(_END) == "1"))
    return F.get(F.get(alone, F.lit(0)), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one syntactically valid JSON object and nothing else.

    NULL, empty, truncated, array, scalar and byte-order-mark-prefixed
    payloads are all false, and so are two objects in a row, single quotes
    and ``NaN``.
    """
    return _whole_object(text, "`-` string").isNotNull()


def decode_json(text: Column, schema, exact_numbers: bool = True) -> Column:
    """Parse ``text`` with ``schema`` (string leaves).

    Payloads that ``is_json_object`` refuses give NULL in every field, never
    an error. A declared group
    that holds a non-object value is NULL while its siblings are kept. With
    ``exact_numbers`` a bare number keeps its own text; without it the
    number is rendered through a double (``0.000`` reads ``0.0``), which is
    cheaper and harmless when the leaf is cast to a number anyway.
    """
    return _whole_object(quote_bare_numbers(text) if exact_numbers else text, schema)


def parse_once(parsed: Column) -> Column:
    """Mark an expensive per-row parse so the optimizer evaluates it exactly once.

    Catalyst pushes filters below deterministic projections and copies the
    projected expression into the filter, so a filter on a decoded field
    would parse the payload again (once per use). The guard on the
    task's partition id is always true but nondeterministic, which keeps
    filters above the projection that decodes.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), parsed)


def payload_text(value: Column) -> Column:
    """Message payload bytes as UTF-8 text."""
    return value.cast("string")


def json_field_text(record: Column, field: str) -> Column:
    """Top-level field of a JSON object as text (NULL when absent or null)."""
    schema = T.StructType([T.StructField(field, T.StringType())])
    return decode_json(record, schema).getField(field)


def _numbers_as_text(record: Column) -> Column:
    """Every bare number as a marked string, so that it survives a parse unchanged."""
    marked = F.regexp_replace(record, F.lit(_TOKEN), F.lit(f"$1{_OPEN}$2{_CLOSE}"))
    numbers = F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))
    return F.replace(F.replace(numbers, F.lit(_OPEN), F.lit('"' + _KEPT)), F.lit(_CLOSE), F.lit('"'))


def set_json_field(record: Column, field: str, value: Column) -> Column:
    """Set (add or replace) top-level ``field`` of a JSON object record to ``value``.

    When the record lacks the field, the new member is inserted in front of
    the raw text. When the field is present, the object is re-serialised
    without it first; numbers keep their own text. NULL ``value`` leaves the
    record unchanged; records that are not JSON objects give NULL.
    """
    added = F.to_json(F.struct(value.alias(field)))
    member = added.substr(F.lit(2), F.length(added) - 2)

    def stamped(members: Column) -> Column:
        others = F.to_json(F.map_filter(members, lambda k, v: k != F.lit(field)))
        bare = F.regexp_replace(others, F.lit(f'"{_KEPT}({_NUMBER})"'), F.lit("$1"))
        base = F.when(F.map_contains_key(members, F.lit(field)), bare).otherwise(record)
        rest = F.regexp_replace(base, F.lit(r"^\s*\{\s*"), F.lit(""))
        return F.concat(F.lit("{"), member, F.when(F.startswith(rest, F.lit("}")), F.lit("")).otherwise(F.lit(",")), rest)

    parsed = F.from_json(_numbers_as_text(record), "map<string,variant>")
    whole = F.get(F.transform(F.array(parsed), stamped), F.lit(0))
    return F.when(~is_json_object(record), F.lit(None).cast("string")).when(value.isNull(), record).otherwise(whole)

"""Typed access to raw JSON record text without schema inference.

Records are parsed once into a VARIANT. Each field is then taken only when its JSON
type matches the declared type, so a quoted "123" never becomes a number and a
number in a text field keeps its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StringType, StructType

# JSON number types a VARIANT reports. A number written with a fraction (7.0) or beyond 64 bits is no integer.
INTEGERS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
INTEGRAL = rf"^({'|'.join(INTEGERS)})$"
FRACTIONAL = r"^(DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"

# How deep the value of a field may nest.
MOST_NESTED = 16

# JSON text in patterns that never step back, so they take time in proportion to the text.
_STRING = r'"(?:[^"\\\r\n]++|\\.)*+"'
_SCALAR = r'[^\s,:"{}\[\]]++'


def _value_pattern(depth: int) -> str:
    nested = "(?!)"
    for _ in range(depth):
        nested = rf"[{{\[](?:[\s,:]++|{_STRING}|{_SCALAR}|{nested})*+[}}\]]"
    return f"(?:{_STRING}|{_SCALAR}|{nested})"


_VALUE = _value_pattern(MOST_NESTED)
_OBJECT = rf'\{{\s*+(?:{_STRING}\s*+:\s*+{_VALUE}\s*+(?:,\s*+(?=")|(?=\}})))*+\}}'
_ENDS = r"\s*+(?:,|\]?\s*+\z)"
_BLANK = r"[ \t\r\n]*+"
# A whole value up to the next comma or the array's end. Anything else is one broken record that
# goes on to the next whole object, to a line that starts without indentation, or to the end.
_RECORD = (rf"(?s)(?:{_OBJECT}|{_STRING}|{_SCALAR})(?={_ENDS})"
           rf"|(?!\]\s*+\z)[^\s,].*?(?=\s*+,\s*+{_OBJECT}{_ENDS}|\s*+,[ \t]*+\r?\n(?=[^\s\"}}\]])|\s*+\]?\s*+\z)")


def array_records(text: Column) -> Column:
    """The elements of a JSON array as an array of texts, each exactly as written.

    Quotes and brackets part the elements, so line ends and indentation don't matter. A record
    that was cut off anywhere costs only itself.
    """
    # Cutting off the opening bracket by its length keeps fewer copies of a long text than replacing it.
    opening = F.length(F.regexp_extract(text, r"\A\uFEFF?\s*+\[", 0))
    return F.regexp_extract_all(F.substr(text, opening + 1), F.lit(_RECORD), 0)


def parse_object(record: Column | str) -> Column:
    """VARIANT of the record when it is one JSON object and nothing else, else NULL."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.when(rec.rlike(rf"(?s)^\s*+{_OBJECT}\s*+\z"), F.try_parse_json(rec))


def is_plain(record: Column, schema: StructType) -> Column:
    """Whether the record has just the fields of ``schema``, in its order, each of its declared type or null.

    Texts with escapes and whole numbers of more than 18 digits don't count as plain. A plain
    record has one reading only, so a parser that takes its schema reads it right and fast.
    """
    values = {LongType(): "-?(?:0|[1-9][0-9]{0,17})", BooleanType(): "true|false", StringType(): r'"[^"\\\x00-\x1F]*+"'}
    fields = [rf'{_BLANK}"{f.name}"{_BLANK}:{_BLANK}(?:null|{values[f.dataType]}){_BLANK}' for f in schema.fields]
    return record.rlike(rf"\A{_BLANK}\{{{','.join(fields)}\}}{_BLANK}\z")


def written_value(record: Column, name: str) -> Column:
    """The value of an object's field exactly as the record writes it, without white space between tokens."""
    before = rf"(?:\s*+{_STRING}\s*+:\s*+{_VALUE}\s*+,)*?"
    value = F.regexp_extract(record, rf'(?s)^\s*+\{{{before}\s*+"\Q{name}\E"\s*+:\s*+({_VALUE})', 1)
    return F.regexp_replace(value, rf"({_STRING})|\s++", "$1")


def field_types(obj: Column) -> Column:
    """Map of every top-level field of an object to its raw VARIANT type name
    ('VOID' for JSON null); absent fields are missing keys. Computed once per record."""
    entries = F.try_variant_get(obj, "$", "map<string,variant>")
    return F.transform_values(entries, lambda _, v: F.schema_of_variant(v))


def kind_of_type(t: Column) -> Column:
    """Coarse JSON type from a raw VARIANT type name: 'absent', 'null', 'string',
    'integer', 'number', 'boolean', 'object' or 'array'."""
    return (F.when(t.isNull(), "absent")
            .when(t == "VOID", "null")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t.isin(*INTEGERS), "integer")
            .when(t.rlike(FRACTIONAL), "number")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .otherwise("other"))


def typed_field(obj: Column, record: Column, name: str, data_type: DataType, type_name: Column) -> Column:
    """Field value under its declared type; a value of another JSON type is NULL,
    except that numbers and booleans in text fields keep their JSON text. ``obj`` is the
    parsed ``record`` and ``type_name`` the field's raw VARIANT type name."""
    if isinstance(data_type, LongType):
        return F.when(type_name.isin(*INTEGERS), F.try_variant_get(obj, f"$.{name}", "bigint"))
    if isinstance(data_type, BooleanType):
        return F.when(type_name == "BOOLEAN", F.variant_get(obj, f"$.{name}", "boolean"))
    if isinstance(data_type, StringType):
        return (F.when(type_name == "STRING", F.variant_get(obj, f"$.{name}", "string"))
                .when(type_name.isin("BOOLEAN", *INTEGERS) | type_name.rlike(FRACTIONAL), written_value(record, name)))
    raise ValueError(f"unsupported declared type {data_type}")


def declared_kind(data_type: DataType) -> str:
    """The JSON type a declared field must hold."""
    if isinstance(data_type, LongType):
        return "integer"
    if isinstance(data_type, BooleanType):
        return "boolean"
    return "string"

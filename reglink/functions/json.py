"""Reading top-level keys of JSON text columns.

Contacts and circuit custom fields arrive as JSON text typed by people or exported by other
systems, so a value may be missing, truncated or not an object at all. Each column is parsed
once with ``from_json`` into a struct, never with one ``get_json_object`` call per key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Contact JSON keys and the output column each one becomes.
CONTACT_COLUMNS: dict[str, str] = {
    "firstName": "first_name",
    "lastName": "last_name",
    "street": "street",
    "streetNumber": "street_number",
    "zip": "postal_code",
    "city": "city",
}

# Circuit custom-field keys and their types: charges are numbers, the rest are dates.
CUSTOM_FIELDS: dict[str, str] = {
    "circ_org_mrc": "decimal(18,2)",
    "circ_org_otc": "decimal(18,2)",
    "circ_org_effective_rfs": "date",
    "circ_org_potential_rfs": "date",
    "circuit_contract_expiry": "date",
    "circuit_contract_expiring_date": "date",
}

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Spark also reads single-quoted text and NaN unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _struct_of(fields: Mapping[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(k, v, True) for k, v in fields.items()])


def parse_json_object(c: Column | str, schema: T.StructType) -> Column:
    """Parse JSON object text into ``schema``; text that is not exactly one well-formed object gives NULL.

    Spark's JSON functions stop after the first value, so ``{"a":1} x`` or ``{"a":1}{"b":2}`` would
    pass alone. The text is therefore parsed as the only field of an object, which finds anything
    that follows (malformed text leaves the field NULL), and must be one element when put into an array, which finds a second value after
    a comma.
    """
    text = _col(c)
    parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), _struct_of({"value": schema}), _STRICT)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone, parsed["value"])


def is_json_object(c: Column | str) -> Column:
    """True when the text is exactly one well-formed JSON object; False otherwise, NULL included."""
    return parse_json_object(c, _struct_of({"value": T.StringType()})).isNotNull()


def contact_fields(c: Column | str = "contact") -> Column:
    """The contact JSON as a struct of six strings keyed by the JSON names.

    A string value is unescaped and kept as typed; a number keeps its decimal text. Keys are
    case-sensitive, extra keys are ignored, and absent keys or JSON null give NULL.
    """
    return parse_json_object(c, _struct_of({k: T.StringType() for k in CONTACT_COLUMNS}))


def with_contact(df, column: str = "contact", into: str = "_contact"):
    """``df`` with the parsed contact struct as column ``into``.

    Parse once in its own projection, then read fields from the struct: Spark keeps an
    expensive expression that is used several times in a projection of its own, whereas
    one projection with several field reads would parse the text once per field.
    """
    return df.withColumn(into, contact_fields(column))


def contact_columns(parsed: Column, keys: Iterable[str] | None = None) -> list[Column]:
    """Output columns (snake-case names) for the chosen contact keys of a parsed struct."""
    chosen = list(keys) if keys is not None else list(CONTACT_COLUMNS)
    return [parsed.getField(k).alias(CONTACT_COLUMNS[k]) for k in chosen]


def custom_fields(c: Column | str = "custom_field_data") -> Column:
    """Circuit custom fields as a struct: charges as variants, dates as text.

    Charges are kept as variants so that a JSON number can be told from a numeric string.
    """
    schema = _struct_of(
        {
            k: (T.VariantType() if t.startswith("decimal") else T.StringType())
            for k, t in CUSTOM_FIELDS.items()
        }
    )
    return parse_json_object(c, schema)


def is_json_number(v: Column) -> Column:
    """Whether a variant holds a JSON number."""
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC_VARIANT), F.lit(False))


def variant_decimal(v: Column, type_name: str = "decimal(18,2)", numbers_only: bool = False) -> Column:
    """A variant number or numeric string as a decimal, rounded half up.

    NULL if it does not fit, and for every other JSON value, ``true`` included.
    """
    value = F.try_variant_get(v, "$", type_name)
    usable = is_json_number(v) if numbers_only else is_json_number(v) | (F.schema_of_variant(v) == "STRING")
    return F.when(usable, value)


def expand_json_fields(
    df,
    column: str,
    fields: Mapping[str, str],
    names: Mapping[str, str] | None = None,
    keep: Iterable[str] = (),
):
    """Promote named top-level JSON keys of ``column`` to typed columns.

    ``fields`` maps each key to a Spark SQL type name; ``string`` keeps the text, ``date``
    accepts strict ``yyyy-MM-dd`` text naming a real day, and decimal types accept a JSON
    number or numeric string rounded half up. An absent key, JSON null, text that is not a
    JSON object or a value that does not convert gives NULL. ``keep`` lists columns to carry.
    """
    from reglink.functions.dates import strict_date

    names = dict(names or {})
    schema = _struct_of(
        {k: (T.VariantType() if t.startswith("decimal") else T.StringType()) for k, t in fields.items()}
    )
    parsed = parse_json_object(column, schema)
    out = [F.col(k) for k in keep]
    for key, type_name in fields.items():
        raw = parsed.getField(key)
        if type_name.startswith("decimal"):
            value = variant_decimal(raw, type_name)
        elif type_name == "date":
            value = strict_date(raw)
        elif type_name == "string":
            value = raw
        else:
            value = raw.try_cast(type_name)
        out.append(value.alias(names.get(key, key)))
    return df.select(*out)

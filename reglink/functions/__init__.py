"""Column expressions shared by the operators: match keys, JSON fields and dates."""

from reglink.functions.keys import house_key, like_contains_pattern, postal_text, text_key, zip_key
from reglink.functions.json import (
    CONTACT_COLUMNS,
    CUSTOM_FIELDS,
    contact_columns,
    contact_fields,
    custom_fields,
    expand_json_fields,
    is_json_object,
    is_json_number,
    with_contact,
)
from reglink.functions.dates import contract_cutoff, strict_date

__all__ = [
    "CONTACT_COLUMNS",
    "CUSTOM_FIELDS",
    "contact_columns",
    "contact_fields",
    "contract_cutoff",
    "custom_fields",
    "expand_json_fields",
    "house_key",
    "is_json_number",
    "is_json_object",
    "like_contains_pattern",
    "postal_text",
    "strict_date",
    "text_key",
    "with_contact",
    "zip_key",
]

"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema avoids inference on every scan and makes a type change
upstream fail loudly instead of drifting silently.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, S, I, B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()
TS, NTZ, BIN, D = T.TimestampType(), T.TimestampNTZType(), T.BinaryType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "street": _schema(("esid", L), ("name", S), ("abbreviation", S)),
    "building": _schema(("egid", L), ("status", S)),
    "entrance": _schema(
        ("egaid", L), ("egid", L), ("esid", L), ("house_number", S), ("postal_code", I),
        ("locality", S), ("is_official", B),
    ),
    "subscription": _schema(("id", L), ("state", S), ("contact", S), ("updated_at", TS)),
    "subscription_change": _schema(
        ("id", L), ("state", S), ("contact", S), ("changed_at", TS), ("received_at", TS)
    ),
    "link": _schema(("subscription_id", L), ("egaid", L), ("updated_at", TS)),
    "circuit": _schema(
        ("id", L), ("cid", S), ("status", S), ("provider_id", L), ("type_id", L),
        ("termination_a_id", L), ("custom_field_data", S),
    ),
    "termination": _schema(
        ("id", L), ("term_side", S), ("site", S), ("port_speed", L), ("xconnect_id", S), ("label", S)
    ),
    "provider": _schema(("id", L), ("name", S)),
    "circuit_type": _schema(("id", L), ("name", S)),
    "attachment": _schema(
        ("mail_uid", S), ("attachment_id", I), ("filename", S), ("mail_timestamp", NTZ), ("payload", BIN)
    ),
    "app_user": _schema(("id", L), ("name", S), ("is_superuser", B), ("created_at", TS)),
    "customer": _schema(
        ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S)
    ),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
        ("o_orderdate", NTZ), ("o_orderpriority", S),
    ),
}

# The user table as first created: a serial id and a name.
USERS_SCHEMA = T.StructType([T.StructField("id", I, False), T.StructField("name", S, True)])

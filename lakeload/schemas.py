"""Schemas of the warehouse records and their source feeds.

A schema is an ordered mapping from column name to Spark type name, so the same value can serve as
a read schema, a set of cast rules or a table definition.
"""

from collections.abc import Iterable, Mapping

from lakeload.functions.quoting import identifier

Schema = Mapping[str, str]

MONEY = "decimal(18,2)"

CUSTOMER: Schema = {
    "customer_id": "bigint",
    "customer_name": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "zip_code": "string",
    "country": "string",
    "registration_date": "date",
    "is_active": "boolean",
    "amount": MONEY,
}

# Optional nested columns that only some source systems provide.
CUSTOMER_EXTRAS: Schema = {
    "tags": "array<string>",
    "loyalty": "struct<tier:string,points:bigint>",
}

CUSTOMER_CHANGE: Schema = {
    "change_id": "bigint",
    "change_type": "string",
    **CUSTOMER,
    "changed_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
}

RAW_ORDER: Schema = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "name": "string",
    "description": "string",
    "email": "string",
    "order_date": "string",
    "amount": "string",
    "updated_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
}

# Target types for the order columns that arrive as strings.
ORDER_TYPES: Schema = {"order_date": "date", "amount": MONEY}

FILE_LINE: Schema = {
    "file_id": "bigint",
    "line_no": "bigint",
    "landed_at": "timestamp_ntz",
    "line_text": "string",
}

WHOLE_FILE: Schema = {
    "file_id": "bigint",
    "folder": "string",
    "landed_at": "timestamp_ntz",
    "file_text": "string",
}

COMMIT: Schema = {
    "load_version": "bigint",
    "load_ts": "timestamp_ntz",
    "load_mode": "string",
}


def to_string_schema(columns: Iterable[str]) -> Schema:
    """Return a schema with all ``columns`` typed as strings."""
    return dict.fromkeys(columns, "string")


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a Spark DDL string."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in schema.items()
    )

"""Schema definitions and validation for the inputs and shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedgauge.frames import Schema

FEED_ACTIONS: Schema = {
    "user_id": "bigint",
    "post_id": "bigint",
    "time": "timestamp",
    "action": "string",
    "gender": "int",
    "age": "int",
    "os": "string",
    "source": "string",
    "city": "string",
    "exp_group": "int",
    "loaded_at": "timestamp",
}

MESSAGE_ACTIONS: Schema = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "time": "timestamp",
    "gender": "int",
    "age": "int",
    "os": "string",
    "loaded_at": "timestamp",
}

LOG_EXPORT_LINES: Schema = {"line_id": "bigint", "service": "string", "line": "string"}

UNIT_FILES: Schema = {"file_id": "bigint", "study": "string", "csv_text": "string"}

EXPERIMENT_UNITS: Schema = {
    "exp_group": "int",
    "user_id": "bigint",
    "likes": "bigint",
    "views": "bigint",
    "ctr": "double",
}

EXPERIMENT_PLAN: Schema = {
    "experiment_id": "bigint",
    "control_group": "int",
    "treatment_group": "int",
    "start_date": "date",
    "end_date": "date",
}

PROFILE_OBSERVATIONS: Schema = {
    "user_id": "bigint",
    "gender": "int",
    "age": "int",
    "os": "string",
    "service": "string",
    "first_seen": "timestamp",
}

CUBE_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

CUBE: Schema = {
    "event_date": "date",
    "dimension": "string",
    "dimension_value": "string",
    **dict.fromkeys(CUBE_MEASURES, "bigint"),
}

# The cube schema of legacy systems, with the date as a string and the counts as doubles.
LEGACY_CUBE: Schema = {
    **CUBE,
    "event_date": "string",
    **dict.fromkeys(CUBE_MEASURES, "double"),
}

# Alternative column names that producers are known to write.
COLUMN_ALIASES = {"receiver_id": ("reciever_id",)}

# Source types that can be cast losslessly to the declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """Raised when an input lacks a declared column or stores it as an incompatible type."""


def add_column_aliases(schema: Schema) -> Schema:
    """Return the schema extended with each column's known aliases."""
    alias_types = {
        alias: schema[name] for name in schema for alias in COLUMN_ALIASES.get(name, ())
    }
    return {**schema, **alias_types}


def validate_schema(df: DataFrame, schema: Schema, source_name: str) -> dict[str, str]:
    """Validate ``df`` against ``schema`` and return a mapping of declared to actual column names.

    Spark reads a declared column as null if the files lack it, so a renamed column would produce
    a report full of zeros. This raises ``SchemaError`` instead, listing all mismatches at once.
    """
    actual_types = _get_column_types(df)
    column_mapping, errors = {}, []
    for name, declared_type in schema.items():
        candidates = (name, *COLUMN_ALIASES.get(name, ()))
        column_mapping[name] = actual_name = next(
            (c for c in candidates if c in actual_types), None
        )
        if actual_name is None:
            errors.append(f"column {name} ({declared_type}) is missing")
        elif actual_types[actual_name] not in (
            declared_type,
            *_NARROWER_TYPES.get(declared_type, ()),
        ):
            errors.append(
                f"column {actual_name} is {actual_types[actual_name]}, but must be {declared_type}"
            )
    if errors:
        raise SchemaError(f"{source_name}: " + "; ".join(errors))
    return column_mapping


def conform_to_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select only the declared columns of ``df``, renamed and cast to match ``schema``."""
    actual_types = _get_column_types(df)
    select_exprs = []
    for name, actual_name in validate_schema(df, schema, source_name).items():
        if (actual_name, actual_types[actual_name]) == (name, schema[name]):
            # Even a redundant alias can prevent two branches of a plan from sharing one scan.
            select_exprs.append(name)
        elif actual_types[actual_name] == "timestamp_ntz":
            # A plain cast would interpret the value in the session time zone rather than UTC.
            select_exprs.append(
                f"CAST(concat(CAST({actual_name} AS string), 'Z') AS timestamp) AS {name}"
            )
        else:
            select_exprs.append(f"CAST({actual_name} AS {schema[name]}) AS {name}")
    return df.selectExpr(*select_exprs)


def _get_column_types(df: DataFrame) -> dict[str, str]:
    return {name.lower(): data_type for name, data_type in df.dtypes}

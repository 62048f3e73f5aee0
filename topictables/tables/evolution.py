"""Schema validation and schema evolution rules for tables."""

from pyspark.sql.types import DataType, StructField, StructType

# Type promotions that Spark's Parquet reader applies on read, so existing files need no rewrite.
_TYPE_PROMOTIONS = {
    "tinyint": {"smallint", "int", "bigint"},
    "smallint": {"int", "bigint"},
    "int": {"bigint"},
    "float": {"double"},
}


class SchemaMismatch(ValueError):
    """Raised when data or a schema change is incompatible with the table schema."""


def evolve_schema(schema: StructType, **types: DataType) -> StructType:
    """Return the schema with the given column types applied, adding any new columns as nullable."""
    fields = [
        StructField(field.name, types.get(field.name, field.dataType), field.nullable)
        for field in schema
    ]
    return StructType(
        fields
        + [
            StructField(name, dtype)
            for name, dtype in types.items()
            if name not in schema.names
        ]
    )


def check_same_columns(expected: StructType, actual: StructType) -> None:
    """Raise `SchemaMismatch` unless both schemas have the same columns and types, in any order."""
    if sorted(field.simpleString() for field in expected) != sorted(
        field.simpleString() for field in actual
    ):
        raise SchemaMismatch(
            f"expected {expected.simpleString()}, got {actual.simpleString()}"
        )


def check_evolution(old_schema: StructType, new_schema: StructType) -> None:
    """Raise `SchemaMismatch` unless `new_schema` can read all data written with `old_schema` unchanged."""
    for old_field in old_schema:
        if old_field.name not in new_schema.names:
            raise SchemaMismatch(f"column {old_field.name} cannot be dropped")
        new_field = new_schema[old_field.name]
        old_type = old_field.dataType.simpleString()
        new_type = new_field.dataType.simpleString()
        if new_type != old_type and new_type not in _TYPE_PROMOTIONS.get(old_type, ()):
            raise SchemaMismatch(
                f"column {old_field.name} cannot change from {old_type} to {new_type}"
            )
        if old_field.nullable and not new_field.nullable:
            raise SchemaMismatch(f"column {old_field.name} cannot become required")
    for field in new_schema:
        if field.name not in old_schema.names and not field.nullable:
            raise SchemaMismatch(f"new column {field.name} must be optional")

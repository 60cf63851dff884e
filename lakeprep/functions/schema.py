"""Nested schema lookups, used to choose a plan based on the fields present in the input."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def get_type_at_path(schema: DataType, path: str) -> DataType | None:
    """Return the type at a dotted ``path``, or None if absent. Ignores case and traverses arrays."""
    current_type: DataType | None = schema
    for name in path.lower().split("."):
        while isinstance(current_type, ArrayType):
            current_type = current_type.elementType
        if not isinstance(current_type, StructType):
            return None
        current_type = next(
            (field.dataType for field in current_type if field.name.lower() == name),
            None,
        )
    return current_type


def has_path(schema: DataType, path: str) -> bool:
    """Return whether ``schema`` has a field at the dotted ``path``."""
    return get_type_at_path(schema, path) is not None


def lowercase_field_names(data_type: DataType) -> DataType:
    """Return the type with all field names recursively lowercased."""
    if isinstance(data_type, StructType):
        return struct_of(
            {
                field.name.lower(): lowercase_field_names(field.dataType)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(lowercase_field_names(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, lowercase_field_names(data_type.valueType))
    return data_type


def struct_of(fields: dict[str, DataType]) -> StructType:
    """Build a StructType with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )

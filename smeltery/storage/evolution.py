"""Backward-compatible schema evolution that keeps existing data files readable."""

from __future__ import annotations

from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from smeltery.errors import InvalidInputError

# Lossless numeric type widenings that Spark supports on read.
_TYPE_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def evolve_schema(stored_schema: StructType, incoming_schema: StructType) -> StructType:
    """Merge ``incoming_schema`` into ``stored_schema``, widening types and appending new columns.

    Column names are matched case-insensitively. Raises ``InvalidInputError`` if neither of a
    column's types can be widened to the other.
    """
    fields = {
        field.name.lower(): StructField(field.name, field.dataType)
        for field in stored_schema
    }
    conflicts = []
    for field in incoming_schema:
        merged_field = fields.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        if _is_same_or_wider_type(merged_field.dataType, field.dataType):
            continue
        if _is_same_or_wider_type(field.dataType, merged_field.dataType):
            merged_field.dataType = field.dataType
        else:
            old_type = merged_field.dataType.simpleString()
            new_type = field.dataType.simpleString()
            conflicts.append(
                f"{merged_field.name} is stored as {old_type} but comes as {new_type}"
            )
    if conflicts:
        raise InvalidInputError("; ".join(conflicts))
    return StructType(list(fields.values()))


def _is_same_or_wider_type(target: DataType, source: DataType) -> bool:
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    name = source.simpleString()
    return name == "void" or target.simpleString() in (
        name,
        *_TYPE_WIDENINGS.get(name, ()),
    )

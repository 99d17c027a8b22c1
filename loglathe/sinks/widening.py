"""Lossless type widening for schema evolution."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
)

_INTEGERS = [ByteType(), ShortType(), IntegerType(), LongType()]
_EXACT_AS_DOUBLE = [ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()]
_MAX_DECIMAL_DIGITS = 38


class IncompatibleFieldError(ValueError):
    """Raised when a field's existing and incoming types have no lossless common type."""


def widen_type(stored: DataType, new: DataType, path: str = "") -> DataType:
    """Return the narrowest common type of `stored` and `new`, with everything nullable.

    Fields match by name at every depth, ignoring case and order, and new fields are appended. Numeric widening must
    be lossless, so mixing long and double is rejected. Parquet files of either type can be read as the result type.
    """
    if isinstance(stored, StructType) and isinstance(new, StructType):
        fields: dict[str, StructField] = {}
        for field in (*stored, *new):
            existing = fields.get(field.name.lower(), field)
            merged = widen_type(
                existing.dataType,
                field.dataType,
                f"{path}.{existing.name}" if path else existing.name,
            )
            fields[field.name.lower()] = StructField(existing.name, merged)
        return StructType(list(fields.values()))
    if isinstance(stored, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(widen_type(stored.elementType, new.elementType, f"{path}[]"))
    if (
        isinstance(stored, MapType)
        and isinstance(new, MapType)
        and stored.keyType == new.keyType
    ):
        return MapType(
            stored.keyType, widen_type(stored.valueType, new.valueType, f"{path}[]")
        )
    if stored == new:
        return stored
    if stored in _INTEGERS and new in _INTEGERS:
        return max(stored, new, key=_INTEGERS.index)
    if stored in _EXACT_AS_DOUBLE and new in _EXACT_AS_DOUBLE:
        return DoubleType()
    if isinstance(stored, DecimalType) and isinstance(new, DecimalType):
        scale = max(stored.scale, new.scale)
        precision = (
            max(stored.precision - stored.scale, new.precision - new.scale) + scale
        )
        if precision <= _MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    raise IncompatibleFieldError(
        f"{path}:{new.simpleString()} does not fit the stored {path}:{stored.simpleString()}"
    )

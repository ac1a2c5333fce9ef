"""Schema evolution that does not require rewriting existing Parquet files.

Columns may be added, and integer or decimal types may be widened at the same scale. Spark reads
existing files with the wider types, and stored values still equal those from the source. This does
not hold for floats or dates: widening them would make every dimension member appear changed.
"""

from collections.abc import Collection

from pyspark.sql.types import DecimalType, IntegralType, StructType

from starspan.functions.rows import widest_type

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def evolve_schema(
    stored: StructType, incoming: StructType, key_cols: Collection[str], table_name: str
) -> StructType:
    """Merge the incoming schema into the stored schema without narrowing any column.

    Args:
        key_cols: Columns whose types must not change, because their hash determines row placement.
        table_name: The table name to use in error messages.

    Raises:
        ValueError: If the incoming schema is missing a column or has an incompatible type.
    """
    if missing := [column for column in stored.names if column not in incoming.names]:
        raise ValueError(f"the new rows of {table_name} lack {missing}")
    fields = []
    for old in stored:
        new = incoming[old.name]
        if old.simpleString() == new.simpleString():
            fields.append(old)
        elif old.name not in key_cols and widest_type(old.dataType) == widest_type(
            new.dataType
        ):
            fields.append(
                max(old, new, key=lambda field: _integer_type_rank(field.dataType))
            )
        else:
            raise ValueError(
                f"{old.simpleString()} of {table_name} cannot become {new.simpleString()}"
            )
    return StructType(
        [*fields, *(new for new in incoming if new.name not in stored.names)]
    )


def _integer_type_rank(data_type: IntegralType | DecimalType) -> int:
    if isinstance(data_type, DecimalType):
        return data_type.precision
    return _INTEGER_TYPES.index(data_type.simpleString())

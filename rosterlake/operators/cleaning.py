"""Schema-driven cleaning steps that need no explicit column list."""

from pyspark.sql import DataFrame

from rosterlake.functions.inference import common_type, type_rank
from rosterlake.functions.sql import identifier
from rosterlake.functions.text import unquoted


def strip_quotes(df: DataFrame) -> DataFrame:
    """Remove stray double quotes and surrounding spaces from every string column."""
    columns = ((identifier(name), dtype) for name, dtype in df.dtypes)
    return df.selectExpr(
        *(
            f"{unquoted(name)} AS {name}" if dtype == "string" else name
            for name, dtype in columns
        )
    )


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that holds its values, inferred in one pass."""
    columns = [identifier(name) for name in df.columns]
    type_ranks = df.selectExpr(*(f"{type_rank(name)} AS {name}" for name in columns))
    dtypes = type_ranks.selectExpr(*map(common_type, columns)).first()
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in zip(columns, dtypes))
    )

"""Lossless bit packing of double columns to reduce shuffle size.

A double such as 27.55 uses all eight bytes and compresses poorly. Scaled to integer hundredths,
three such values fit in one long. A group of three is shuffled unpacked if any value is null,
negative, too large or has more than two decimal places.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rosterlake.functions.sql import identifier

_VALUES_PER_LONG = 3
_BITS_PER_VALUE = 21
_MAX_PACKED_VALUE = 2**_BITS_PER_VALUE - 1


def shuffle_bit_packed(
    df: DataFrame, metric_cols: Sequence[str], shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the double columns ``metric_cols``, apply ``shuffle`` and unpack them.

    ``shuffle`` must only redistribute rows and must not reference ``metric_cols``.
    """
    packed_exprs = []
    fallback_exprs = []
    unpack_exprs = {}
    for start in range(0, len(metric_cols), _VALUES_PER_LONG):
        names = [
            identifier(name) for name in metric_cols[start : start + _VALUES_PER_LONG]
        ]
        packable = " AND ".join(map(_is_packable, names))
        bit_fields = (
            f"shiftleft(bigint(rint({c} * 100d)), {i * _BITS_PER_VALUE})"
            for i, c in enumerate(names)
        )
        packed_exprs.append(
            f"if({packable}, {' | '.join(bit_fields)}, NULL) AS _narrow_{start}"
        )
        fallback_exprs.append(
            f"if({packable}, NULL, array({', '.join(names)})) AS _wide_{start}"
        )
        for i, name in enumerate(names):
            hundredths = f"(shiftright(_narrow_{start}, {i * _BITS_PER_VALUE}) & {_MAX_PACKED_VALUE})"
            unpack_exprs[name] = (
                f"coalesce({hundredths} / 100d, _wide_{start}[{i}]) AS {name}"
            )
    columns = [identifier(name) for name in df.columns]
    # Numbers and dates vary between rows, while strings mostly repeat. Grouping columns by type
    # keeps the repeated bytes contiguous, so they compress better.
    dtypes = {
        c: dtype for c, (_, dtype) in zip(columns, df.dtypes) if c not in unpack_exprs
    }
    double_cols, date_cols = (
        [c for c in dtypes if dtypes[c] == dtype] for dtype in ("double", "date")
    )
    other_cols = [c for c in dtypes if c not in (*double_cols, *date_cols)]
    shuffled_df = shuffle(
        df.selectExpr(
            *double_cols, *packed_exprs, *date_cols, *fallback_exprs, *other_cols
        )
    )
    return shuffled_df.selectExpr(*(unpack_exprs.get(name, name) for name in columns))


def _is_packable(value: str) -> str:
    in_range = f"{value} >= 0d AND {value} <= {_MAX_PACKED_VALUE / 100}d"
    return f"{in_range} AND rint({value} * 100d) / 100d = {value}"

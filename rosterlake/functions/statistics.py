"""Statistical expressions that handle constant columns and extreme values."""

import sys

# Equal ratios computed from different sums can differ slightly due to floating-point error.
_NOISE_TOLERANCE = "1e-14d"


def clamp_to_finite(value: str) -> str:
    """Clamp infinity from an upstream overflow to the largest finite double of the same sign."""
    return f"if(abs({value}) = double('inf'), signum({value}) * {sys.float_info.max}d, {value})"


def has_variance(value: str) -> str:
    """Check whether a group's values differ by more than the floating-point tolerance."""
    return f"(max({value}) - min({value}) > {_NOISE_TOLERANCE} * max(abs({value})))"


def correlation(x: str, y: str) -> str:
    """Return Pearson's correlation, or null for a constant input, where Spark's ``corr`` fails."""
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if({has_variance(x)} AND {has_variance(y)}, {pearson}, NULL)"

"""SQL expressions for shared staffing ratios. Each is a ratio of sums, never a mean of ratios."""

from rosterlake.functions import exact

# Maps each sum used in the ratios to its daily source column.
DAILY_SOURCES = {
    "residents": "mdscensus",
    "hours": "total_nurse_hours",
    "contract_hours": "total_contract_hours",
}


def staffing_sum_exprs(over: str | None = None) -> dict[str, str]:
    """Build the ``DAILY_SOURCES`` sum expressions for a group or window of facility days."""
    return {name: exact.total(column, over) for name, column in DAILY_SOURCES.items()}


def hprd(otherwise: str = "0d") -> str:
    """Return SQL for nurse hours per resident day, using :func:`staffing_sum_exprs` columns."""
    return exact.ratio("hours", "residents", otherwise)


def contractor_pct(otherwise: str = "0d") -> str:
    """Return SQL for contractor percentage of hours, using :func:`staffing_sum_exprs` columns."""
    return exact.percent("contract_hours", "hours", otherwise)

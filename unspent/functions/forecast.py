"""Expressions for the pace-based breakage forecast and the resulting revenue."""

# Differences of floating-point hours below this are treated as rounding error.
TOLERANCE = 1e-9


def projected_usage(pace: str, cycle_days: str, used: str, purchased: str) -> str:
    """Extrapolate a daily pace to the full cycle, clamped between the hours already used and the hours purchased."""
    return f"least(greatest(({pace}) * {cycle_days}, {used}), {purchased})"


def zero_if_tiny(hours: str) -> str:
    """Replace floating-point hours within ``TOLERANCE`` of zero with zero."""
    return f"IF(abs({hours}) < {TOLERANCE}, 0D, {hours})"


def commission(hours: str, price: str, rate: float) -> str:
    """Return the platform's commission on the value of used hours."""
    return f"({hours}) * {price} * {float(rate)}D"


def revenue_columns(
    prefix: str, breakage: str, purchased: str, price: str, rate: float
) -> dict[str, str]:
    """Return a cycle's revenue expressions: the full price of unused hours plus commission on used hours."""
    return {
        f"{prefix}_breakage_usd": f"{breakage} * {price}",
        f"{prefix}_commission_usd": commission(
            f"{purchased} - {breakage}", price, rate
        ),
        f"{prefix}_total_revenue_usd": f"{prefix}_breakage_usd + {prefix}_commission_usd",
    }

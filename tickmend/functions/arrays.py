"""SQL expression builders for arithmetic on array columns."""


def array_sum(array_expr: str, zero: str = "0D") -> str:
    """Return SQL that sums an array's non-null elements in order. `zero` is a literal of the result type."""
    return f"aggregate({array_expr}, {zero}, (so_far, addend) -> so_far + coalesce(addend, {zero}))"

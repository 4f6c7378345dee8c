"""Reconciliation checks that prevent jobs from committing inconsistent tables."""


class TotalsMismatchError(RuntimeError):
    """Raised when totals that should match differ."""


def require_equal_totals(**totals: int) -> None:
    """Raise `TotalsMismatchError`, listing every total, if the totals are not all equal."""
    if len(set(totals.values())) > 1:
        raise TotalsMismatchError(
            ", ".join(f"{name} has {count}" for name, count in totals.items())
        )

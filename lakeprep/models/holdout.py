"""Train/test split for model evaluation."""

from __future__ import annotations


def is_held_out(id_col: str) -> str:
    """Return a SQL predicate matching ids that end in 0 or 1, a deterministic holdout of about 20%."""
    return f"right({id_col}, 1) IN ('0', '1')"

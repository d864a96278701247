"""Connection outcome from the flow state string.

A state of ``S`` plus one character, optionally followed by ``R`` (``S_``,
``S_R``, ``SR``, ``SA``, ``SAR``) is a failed connection attempt: the SYN was
sent and at most a reset came back.  Any other non-empty state counts as an
established connection.  An empty or missing state is in neither class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_failed(state: Column) -> Column:
    return state.like("S_") | state.like("S_R")


def is_literal_failed(state: Column) -> Column:
    """The stricter reading: exactly ``S_`` or ``S_R``."""
    return state.isin("S_", "S_R")


def has_state(state: Column) -> Column:
    return state.isNotNull() & (state != "")


def is_established(state: Column) -> Column:
    return has_state(state) & ~is_failed(state)


def outcome(state: Column) -> Column:
    return (
        F.when(~has_state(state) | state.isNull(), F.lit("none"))
        .when(is_failed(state), F.lit("failed"))
        .otherwise(F.lit("established"))
    )

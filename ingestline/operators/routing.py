"""Validation and lateness predicates, and the three-way route.

Validity and lateness are two independent predicates.  The route combines
them with validation first, so a record that is both invalid and late is only
``invalid`` and is never dead-lettered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ingestline.settings import (
    CORRUPT_COLUMN,
    DEFAULT_CONTRACT,
    ROUTE_INVALID,
    ROUTE_LATE,
    ROUTE_ON_TIME,
    EventContract,
)


def invalid_reasons(contract: EventContract = DEFAULT_CONTRACT) -> dict[str, Column]:
    """What can make a record invalid: 'corrupt', and each required field by name when it is null."""
    return {"corrupt": F.col(CORRUPT_COLUMN).isNotNull(), **{c: F.col(c).isNull() for c in contract.required}}


def valid_condition(contract: EventContract = DEFAULT_CONTRACT) -> Column:
    """No reason of ``invalid_reasons`` applies.

    The predicate is never null, so ``~valid_condition()`` is its exact
    complement.  Empty strings, negative values and unknown names are valid.
    """
    return F.coalesce(*(F.when(applies, F.lit(name)) for name, applies in invalid_reasons(contract).items())).isNull()


def late_condition(threshold_seconds: int | None = None,
                   contract: EventContract = DEFAULT_CONTRACT) -> Column:
    """Arrival delay (whole seconds) above the threshold; null when event time is null."""
    t = contract.lateness_seconds if threshold_seconds is None else threshold_seconds
    return F.col("delay_seconds") > F.lit(t)


def on_time_condition(threshold_seconds: int | None = None,
                      contract: EventContract = DEFAULT_CONTRACT) -> Column:
    """Arrival delay at most the threshold, future-dated (negative) delays included."""
    t = contract.lateness_seconds if threshold_seconds is None else threshold_seconds
    return F.col("delay_seconds") <= F.lit(t)


def route_column(contract: EventContract = DEFAULT_CONTRACT) -> Column:
    """'invalid', else 'late', else 'on_time'."""
    return (
        F.when(~valid_condition(contract), F.lit(ROUTE_INVALID))
        .when(late_condition(contract=contract), F.lit(ROUTE_LATE))
        .otherwise(F.lit(ROUTE_ON_TIME))
    )


def valid_events(events: DataFrame, contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    return events.filter(valid_condition(contract))


def invalid_events(events: DataFrame, contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    return events.filter(~valid_condition(contract))


def on_time_events(events: DataFrame, threshold_seconds: int | None = None,
                   contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    """Records within the threshold, valid or not; null event times pass neither filter."""
    return events.filter(on_time_condition(threshold_seconds, contract))


def late_events(events: DataFrame, threshold_seconds: int | None = None,
                contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    """Records beyond the threshold, valid or not.  Stateless: judged per record."""
    return events.filter(late_condition(threshold_seconds, contract))


def split_routes(events: DataFrame, contract: EventContract = DEFAULT_CONTRACT
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(invalid, late, on_time) views of a routed frame; their union is the input."""
    r = F.col("route") if "route" in events.columns else route_column(contract)
    return (
        events.filter(r == ROUTE_INVALID),
        events.filter(r == ROUTE_LATE),
        events.filter(r == ROUTE_ON_TIME),
    )

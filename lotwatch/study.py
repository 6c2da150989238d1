"""Study parameters: the city, snapshot years and date windows."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

OUTCOME_YEARS = 3
LOOKBACK_YEARS = 5


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. A ``start`` of ``None`` means no lower bound."""

    start: date | None
    end: date

    @classmethod
    def years(cls, start_year: int | None, end_year: int) -> DateRange:
        return cls(
            None if start_year is None else date(start_year, 1, 1),
            date(end_year, 12, 31),
        )


@dataclass(frozen=True)
class Study:
    """Configuration for computing features and labels.

    Features describe a parcel as of 31 December of a snapshot year, and the label indicates whether it
    was demolished afterwards. A study may cover several snapshot years at once without
    additional scans of the source tables.

    Attributes:
        city: Parcels in other cities are ignored.
        snapshot_year: The primary snapshot year.
        other_years: Additional snapshot years, for panels and backtests.
        baseline_year: Changes in assessed value are measured from this year.
        outcome: The label window of ``snapshot_year``. By default, and for the other years, it is
            the three calendar years after the snapshot.
        include_condos: Whether condominium units belong to the cohort.
        radius_ft: Maximum distance at which a permit counts as nearby.
        nearby_by_area: Count demolitions per community area instead of within the radius. This is
            much coarser, but needs no geocoded permits.
        tolerance_ft: Maximum distance from a lot at which a renovation permit's point still matches it.
        min_sale_price: Sales at or below this price are treated as nominal transfers.
    """

    city: str = "TARNWICK"
    snapshot_year: int = 2023
    other_years: tuple[int, ...] = ()
    baseline_year: int = 2018
    outcome: DateRange | None = None
    include_condos: bool = False
    radius_ft: float = 1640.0
    nearby_by_area: bool = False
    tolerance_ft: float = 10.0
    min_sale_price: float = 10_000.0

    def also_at(self, *years: int) -> Study:
        """Return a copy of the study with additional snapshot years."""
        return replace(self, other_years=self.other_years + years)

    @property
    def alone(self) -> Study:
        """A copy of the study with only the primary snapshot year."""
        return replace(self, other_years=())

    @property
    def years(self) -> list[int]:
        return sorted({self.snapshot_year, *self.other_years})

    @property
    def history(self) -> dict[int, DateRange]:
        """The full history window for each snapshot year, through the end of that year."""
        return {year: DateRange.years(None, year) for year in self.years}

    @property
    def lookback(self) -> dict[int, DateRange]:
        """The lookback window for each snapshot year, covering that year and the previous five."""
        return {
            year: DateRange.years(year - LOOKBACK_YEARS, year) for year in self.years
        }

    @property
    def last_two_years(self) -> dict[int, DateRange]:
        """The two-year window for each snapshot year, covering that year and the previous one."""
        return {year: DateRange.years(year - 1, year) for year in self.years}

    @property
    def outcomes(self) -> dict[int, DateRange]:
        """The outcome window for each snapshot year, in which a demolition produces a positive label."""
        windows = {
            year: DateRange.years(year + 1, year + OUTCOME_YEARS) for year in self.years
        }
        if self.outcome is not None:
            windows[self.snapshot_year] = self.outcome
        return windows

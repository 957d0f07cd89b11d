"""Parameters for the standard score."""

from dataclasses import asdict, dataclass
from datetime import date

from warmtrail.functions.sql import Sql, literal

CATEGORY_COUNT = 100
DEFAULT_SIZES = {
    "range_days": 4,
    "range_weeks": 2,
    "range_months": 1,
    "category_count": CATEGORY_COUNT,
}


@dataclass(frozen=True)
class ScoreParameters:
    """The as-of date, lookback windows and category count used to compute a score.

    Attributes:
        as_of: The scoring date. Visits on or after it do not contribute to heat.
        range_days: The first lookback window, in days.
        range_weeks: The second lookback window, in weeks.
        range_months: The third lookback window, in 30-day months.
        category_count: Categories 1 to this number get a vector slot; others are dropped.
    """

    as_of: date
    range_days: int = DEFAULT_SIZES["range_days"]
    range_weeks: int = DEFAULT_SIZES["range_weeks"]
    range_months: int = DEFAULT_SIZES["range_months"]
    category_count: int = DEFAULT_SIZES["category_count"]

    def __post_init__(self) -> None:
        if type(self.as_of) is not date:
            raise TypeError(f"as_of must be a date, not {self.as_of!r}")
        for name in DEFAULT_SIZES:
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    def as_columns(self, **overrides: Sql) -> list[Sql]:
        """Return the parameters as named columns, using literals unless given in ``overrides``.

        The scoring expressions read their parameters from columns, so the same code supports one
        value for a whole run, one per advertiser, or one as-of date per campaign contact.
        """
        values = {
            name: literal(value) for name, value in asdict(self).items()
        } | overrides
        return [f"{value} AS {name}" for name, value in values.items()]

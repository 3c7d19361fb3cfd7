"""The training window for the forecasts."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START_SETTING = "spark.stallwise.training.start"
END_SETTING = "spark.stallwise.training.end"


@dataclass(frozen=True)
class TrainingWindow:
    """A range of full weeks, as a partial week would look like a sales drop. Defaults to the 85 with enough volume."""

    start: date = date(2017, 1, 2)
    end: date = date(2018, 8, 19)

    def __post_init__(self):
        if (self.start.isoweekday(), self.end.isoweekday()) != (
            1,
            7,
        ) or self.end < self.start:
            raise ValueError(
                f"training must run from a Monday to a later Sunday, not from {self.start} to {self.end}"
            )

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingWindow":
        """Read the training window from the DataFrame's Spark session config."""
        conf = df.sparkSession.conf
        start = conf.get(START_SETTING, str(cls.start))
        end = conf.get(END_SETTING, str(cls.end))
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def last_week(self) -> date:
        """The Monday of the window's last week."""
        return self.end - timedelta(days=6)

    @property
    def open_month(self) -> date:
        """The first day of the month in which the forecast begins."""
        return (self.end + timedelta(days=1)).replace(day=1)

    @property
    def months(self) -> set[str]:
        """The first day of each month that overlaps the window, as ISO date strings."""
        days = (
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days + 1)
        )
        return {str(day.replace(day=1)) for day in days}

    def holds_purchase(self) -> Column:
        """Return a predicate for rows whose purchase date falls within the window."""
        return F.col("order_purchase_date").between(self.start, self.end)

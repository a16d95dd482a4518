"""Three-sigma outlier test for counts, using exact integer arithmetic."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BURST_SIGMAS = 3

_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to a decimal type wide enough to hold sums of squares without overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast(_WIDE_DECIMAL_TYPE)


def square(count: Column | str) -> Column:
    return to_wide_decimal(count) * to_wide_decimal(count)


@dataclass(frozen=True)
class Baseline:
    """Summary statistics for a sample of counts: size, sum and sum of squares.

    All three are additive across partitions of the sample, and results do not depend on row order.
    """

    size: Column
    total: Column
    squares: Column

    def _spread(self) -> Column:
        """Return the sample variance multiplied by ``size * (size - 1)``."""
        return to_wide_decimal(self.size) * to_wide_decimal(self.squares) - square(
            self.total
        )

    def mean(self) -> Column:
        return F.try_divide(self.total.cast("double"), self.size.cast("double"))

    def std(self) -> Column:
        """Return the sample standard deviation, or null for fewer than two observations."""
        size = self.size.cast("double")
        return F.sqrt(F.try_divide(self._spread().cast("double"), size * (size - 1)))

    def is_burst(self, count: Column) -> Column:
        """Check that the variance is nonzero and ``count`` is strictly above mean + 3 sigma."""
        deviation = to_wide_decimal(self.size) * to_wide_decimal(
            count
        ) - to_wide_decimal(self.total)
        threshold = BURST_SIGMAS**2 * to_wide_decimal(self.size) * self._spread()
        return (
            (self._spread() > 0)
            & (deviation > 0)
            & (square(deviation) * to_wide_decimal(self.size - 1) > threshold)
        )

"""Column expressions that extract years from date strings and UTC dates from Unix timestamps.

Nothing here depends on the session's time zone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starshelf.functions.bits import MASK_BITS, block_index, bit_mask_in_block

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of four-digit years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not 1000 <= self.first <= self.last <= 9999:
            raise ValueError(
                f"not a range of four-digit years: {self.first} to {self.last}"
            )

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def covers(self, unix_seconds: Column) -> Column:
        """Check whether a Unix timestamp is in range, using BETWEEN to allow predicate pushdown."""
        start = datetime(self.first, 1, 1, tzinfo=UTC)
        end = datetime(self.last, 12, 31, 23, 59, 59, tzinfo=UTC)
        return unix_seconds.between(int(start.timestamp()), int(end.timestamp()))

    def as_mask(self, year: Column) -> Column:
        """Encode a year as one bit in an array of longs, so a set of years has a fixed size."""
        offset = year - self.first
        return F.array(
            *(
                F.when(block_index(offset) == i, bit_mask_in_block(offset))
                for i in self._mask_parts
            )
        )

    def union(self, mask: Column) -> Column:
        """Aggregate year bitmasks into their union with a bitwise OR."""
        return F.array(*(F.bit_or(mask[i]) for i in self._mask_parts))

    def in_mask(self, mask: Column) -> Column:
        """Decode a bitmask into a sorted array of years."""
        years = F.sequence(F.lit(self.first), F.lit(self.last))
        return F.filter(
            years,
            lambda _, i: mask[block_index(i)].bitwiseAND(bit_mask_in_block(i)) != 0,
        )

    @property
    def _mask_parts(self) -> range:
        return range((self.last - self.first) // MASK_BITS + 1)


# Default year range for reports.
REPORT_YEARS = YearRange(1996, 2018)


def four_digit_numbers(text: Column) -> Column:
    """Extract distinct four-digit numbers, with overlaps: '2002003' gives 2002, 20, 200 and 2003.

    Nearly all dates look like '03 5, 2005', where only the last four characters can match. These
    take a fast path that skips the regex, which would otherwise dominate every yearly scan.
    """
    is_standard_format = (
        (F.octet_length(text) <= 12)
        & (F.substring(text, 3, 1) == " ")
        & (F.substring(text, -6, 2) == ", ")
    )
    suffix_match = F.array(F.substring(text, -4, 4).try_cast("int"))
    regex_matches = F.regexp_extract_all(text, F.lit(r"(?=([0-9]{4}))"), 1).cast(
        "array<int>"
    )
    return F.when(is_standard_format, suffix_match).otherwise(
        F.array_distinct(regex_matches)
    )


def extract_years(text: Column, years: YearRange = REPORT_YEARS) -> Column:
    """Extract all in-range years from a date string, regardless of its format."""
    numbers = F.coalesce(four_digit_numbers(text), F.array())
    return F.filter(numbers, lambda number: number.between(years.first, years.last))


def utc_day(unix_seconds: Column, years: YearRange = REPORT_YEARS) -> Column:
    """Convert Unix seconds to a UTC date, or null if out of range (e.g. zero or milliseconds)."""
    epoch_days = F.floor(unix_seconds / SECONDS_PER_DAY).try_cast("int")
    return F.when(years.covers(unix_seconds), F.date_from_unix_date(epoch_days))


def utc_instant(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ value to a TIMESTAMP, interpreting it as UTC."""
    since_epoch = timestamp_ntz - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(20, 6)"))

"""Money arithmetic.

Amounts stay decimal until a report's final projection, so totals, ties and thresholds do not
depend on the order in which partitions are summed.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def line_gross() -> Column:
    """Return a sale line's amount before discount and tax."""
    return F.col("selling_price") * F.col("sold_quantity")


def purchase_value() -> Column:
    """Return the total cost of a purchased batch."""
    return F.col("purchase_price") * F.col("purchase_quantity")


def added_tax(gross: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the tax on a tax-exclusive `gross`, at a `rate` from 0 to 100."""
    return _to_column(gross) * (_to_column(rate) * F.lit(Decimal("0.01")))


def contained_tax(gross: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the tax portion of a tax-inclusive `gross`, at a `rate` from 0 to 100."""
    return _to_column(gross) * ratio(rate, _to_column(rate) + 100)


def net(gross: ColumnOrName, discount: ColumnOrName, tax: ColumnOrName) -> Column:
    """Return gross minus discount plus tax. The result is null only if `gross` is null."""
    return _to_column(gross) - or_zero(discount) + or_zero(tax)


def times(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply `amount` by `count`, skipping the slow multiplication for the usual count of 1."""
    amount = _to_column(amount)
    count = _to_column(count)
    return F.when(count == 1, amount).otherwise(amount * count)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum `value`, returning 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0.

    Both are scaled to whole cents, which doubles represent exactly, so equal fractions such as
    0.10/0.40 and 0.30/1.20 give the same double and tie in a ranking.
    """
    return F.try_divide(
        (_to_column(numerator) * 100).cast("double"),
        (_to_column(denominator) * 100).cast("double"),
    )


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `ratio` as a percentage."""
    return ratio(numerator, denominator) * 100


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double."""
    return report.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in report.schema
            if isinstance(field.dataType, DecimalType)
        }
    )

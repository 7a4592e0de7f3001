"""Column expressions for identifying comparable fares and converting prices to cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faretrail.functions.columns import ColumnOrName, as_column
from faretrail.settings import HOME_CURRENCY


def is_fare(currency: str = HOME_CURRENCY) -> Column:
    """Return whether an offer is a valid fare, meaning it has a positive price in the given currency."""
    return (F.col("price") > 0) & (F.col("currency") == currency)


def cents(price: ColumnOrName) -> Column:
    """Convert a price to integer cents, rounding half up, so that sums and comparisons are exact."""
    return F.floor(as_column(price) * 100 + 0.5)

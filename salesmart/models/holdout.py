"""Time-based splitting of sales into training, test and missing-target sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date, when


def cutoff_date(sales: DataFrame, days: int) -> Column:
    """Return the date ``days`` before the latest purchase, or null if no sale has a date."""
    (epoch_day,) = sales.agg(unix_date(F.max("data_compra")) - days).first()
    return date_from_unix_date(lit(epoch_day))


def split_by_time(sales: DataFrame, target_col: str, test_days: int = 90) -> DataFrame:
    """Add the split column ``conjunto``: ``test`` for the last ``test_days``, else ``train``.

    Rows with a null ``target_col`` are marked ``missing``. Other rows without a date are dropped.
    """
    cutoff = cutoff_date(sales, test_days)
    split = (
        when(col(target_col).isNull(), "missing")
        .when(col("data_compra") > cutoff, "test")
        .when(col("data_compra") <= cutoff, "train")
    )
    return sales.withColumn("conjunto", split).filter("conjunto IS NOT NULL")

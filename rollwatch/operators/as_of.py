"""As-of (point-in-time) join of daily rows to the latest facts known on each date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, last, lit

from rollwatch.schemas import STOCK_DAY_KEY


def as_of_join(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Add each column of ``facts`` to ``df``, using the stock's last non-null value on or before the row's date.

    Both inputs must have at most one row per stock and date. They are unioned and forward-filled per stock,
    which takes a single shuffle and sort and avoids joining each row to all earlier rows.
    """
    fact_columns = [column for column in facts.columns if column not in STOCK_DAY_KEY]
    timeline = df.withColumn("_asking", lit(True)).unionByName(
        facts, allowMissingColumns=True
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date", asc_nulls_first("_asking"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumns(
        {column: last(column, ignorenulls=True).over(window) for column in fact_columns}
    )
    return filled.filter("_asking").drop("_asking")

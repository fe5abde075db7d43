"""Personal data retention: find inactive payers and null out their PII."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rowtide.functions.clock import wall_clock
from rowtide.functions.payments import has_payer
from rowtide.operators.skew import lookup_join

PERSONAL_COLUMNS = ("mobileNo", "cnic", "codeOTP", "paymentToken")


def find_inactive_payers(tables: Iterable[DataFrame], cutoff: datetime) -> DataFrame:
    """Return each ``mobileNo`` whose latest ``createdDate`` across tables precedes ``cutoff``."""
    activity_dfs = (
        table.where(has_payer()).select("mobileNo", "createdDate") for table in tables
    )
    is_inactive = (F.max("createdDate") < wall_clock(cutoff)).alias("lapsed")
    payers_df = (
        reduce(DataFrame.union, activity_dfs).groupBy("mobileNo").agg(is_inactive)
    )
    return payers_df.where("lapsed").select("mobileNo")


def erase_personal_data(df: DataFrame, payers_df: DataFrame) -> DataFrame:
    """Null out the PII columns of the payers in ``payers_df`` and flag their rows as ``erased``.

    Rows flagged by a previous run stay flagged.
    """
    joined_df = lookup_join(
        df, payers_df.withColumn("_lapsed", lit(True)), ["mobileNo"]
    )
    is_retained = col("_lapsed").isNull()
    columns = (
        when(is_retained, col(name)).alias(name) if name in PERSONAL_COLUMNS else name
        for name in df.drop("erased").columns
    )
    already_erased = col("erased") if "erased" in df.columns else lit(False)
    return joined_df.select(*columns, (~is_retained | already_erased).alias("erased"))

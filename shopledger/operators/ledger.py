"""The profit-and-loss ledger: one row per shop and settlement day.

Earlier runs appended rows, so a day can appear twice; the merge rules here
decide which row stands. All of them are aggregates or anti-joins keyed by
(shop_id, settlement_date), which the ledger is small enough to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.operators.detail import join_on_keys
from shopledger.schema import PNL_COLUMNS

KEY = ("shop_id", "settlement_date")
LEDGER_COLUMNS = ("shop_id", "settlement_date", *PNL_COLUMNS)


def latest_history(history: DataFrame) -> DataFrame:
    """The standing ledger row of each dated (shop, day): latest `written_at`, then larger profit, commission.

    A `max_by` aggregate rather than a ranking window, so a day written many
    times is reduced map-side before the shuffle.
    """
    fields = [c for c in history.columns if c not in KEY]
    best = F.max_by(F.struct(*fields), F.struct("written_at", "profit", "commission"))
    return (history.where(F.col("settlement_date").isNotNull())
            .groupBy(*KEY).agg(best.alias("__row"))
            .select(*KEY, *[F.col(f"__row.{f}").alias(f) for f in fields]))


def merge_ledger(history: DataFrame, computed: DataFrame) -> DataFrame:
    """Ledger after a merge: computed rows win; otherwise the standing history row.

    History rows without a settlement date cannot be matched to a day and are
    kept unchanged. `from_history` tells which side each row came from.
    """
    cols = [c for c in history.columns]
    new = computed.select(*[F.col(c) if c in computed.columns else F.lit(None).cast(history.schema[c].dataType)
                            .alias(c) for c in cols]).withColumn("from_history", F.lit(False))
    standing = latest_history(history)
    kept = join_on_keys(standing, computed.select(*KEY), KEY, "left_anti")
    undated = history.where(F.col("settlement_date").isNull())
    old = kept.select(*cols).unionByName(undated.select(*cols)).withColumn("from_history", F.lit(True))
    return new.unionByName(old)


def duplicate_reports(history: DataFrame) -> DataFrame:
    """Dated shop days written two or more times, and whether the copies disagree on any figure."""
    differs = F.lit(False)
    for c in PNL_COLUMNS:
        partly_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        differs = differs | F.coalesce((F.min(c) != F.max(c)) | partly_null, F.lit(False))
    return (history.where(F.col("settlement_date").isNotNull())
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("copies"), differs.alias("differing"))
            .where(F.col("copies") >= 2))


def drift(history: DataFrame, computed: DataFrame) -> DataFrame:
    """Standing ledger rows against recomputed figures on the days present in both."""
    old = latest_history(history).select(*KEY, *[F.col(c).alias(f"ledger_{c}") for c in
                                                 ("revenue", "settlement", "profit")])
    j = join_on_keys(computed.select(*KEY, "revenue", "settlement", "profit"), old, KEY, "inner")
    return j.select(*KEY,
                    "ledger_revenue", "revenue", (F.col("revenue") - F.col("ledger_revenue")).alias("revenue_diff"),
                    "ledger_settlement", "settlement",
                    (F.col("settlement") - F.col("ledger_settlement")).alias("settlement_diff"),
                    "ledger_profit", "profit", (F.col("profit") - F.col("ledger_profit")).alias("profit_diff"))


def clean_for_export(df: DataFrame) -> DataFrame:
    """Cells ready for a spreadsheet: numbers unchanged, everything else text.

    A null number stays null; other nulls become ''; apostrophes in text are
    doubled; dates and timestamps become ISO text. Column order is kept.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.NumericType):
            out.append(c)
            continue
        if isinstance(f.dataType, T.StringType):
            text = F.replace(c, F.lit("'"), F.lit("''"))
        elif isinstance(f.dataType, T.DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            text = F.replace(c.cast("string"), F.lit("'"), F.lit("''"))
        out.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*out)

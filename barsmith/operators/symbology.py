"""The symbology table: contract dimension, symbol decoding and symbology checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import symbols
from barsmith.operators.joins import bounded_broadcast


def parse_iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; NULL unless it is a real calendar date in that form."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(well_formed, F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def decode_columns(sym: Column, year_min_length: int = 5) -> list[Column]:
    """Underlying, month and year codes, contract type and month name of a symbol."""
    return [
        symbols.underlying(sym).alias("underlying_symbol"),
        symbols.month_code(sym).alias("contract_month_code"),
        symbols.year_code(sym, year_min_length).alias("contract_year_code"),
        symbols.contract_type(sym).alias("contract_type"),
        symbols.month_name(sym).alias("contract_month_name"),
    ]


def root_filter(symbology: DataFrame, root: str = "NQ") -> DataFrame:
    """Symbology rows whose symbol starts with ``root`` (case-sensitive, as stored)."""
    return symbology.filter(F.col("raw_symbol").startswith(root))


def contract_dimension(symbology: DataFrame, root: str = "NQ", year_min_length: int = 5) -> DataFrame:
    """One decoded row per symbology row of product ``root``, repeats kept.

    ``year_min_length=4`` gives the corrected year decoding for four-character
    symbols such as ``NQM5``.
    """
    sym = F.col("raw_symbol")
    return root_filter(symbology, root).select(
        sym, F.col("instrument_id"), parse_iso_date(F.col("date")).alias("valid_date"),
        *decode_columns(sym, year_min_length))


def symbol_decode(symbology: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw symbol, of every root, decoded."""
    sym = F.col("raw_symbol")
    return (symbology.select(sym).filter(sym.isNotNull()).distinct()
            .select(sym, *decode_columns(sym)))


def symbol_reuse(symbology: DataFrame) -> DataFrame:
    """Symbols mapped to two or more instruments, with the span of dates they were listed."""
    valid = parse_iso_date(F.col("date"))
    return (symbology.filter(F.col("raw_symbol").isNotNull() & F.col("instrument_id").isNotNull())
            .groupBy("raw_symbol").agg(
                F.count_distinct("instrument_id").alias("instrument_count"),
                F.min(valid).alias("first_date"), F.max(valid).alias("last_date"))
            .filter(F.col("instrument_count") >= 2))


def anomaly_reason() -> Column:
    """The first problem of a symbology row, or NULL."""
    sym = F.col("raw_symbol")
    return (F.when(sym.isNull(), F.lit("null_symbol"))
            .when(F.col("instrument_id").isNull(), F.lit("null_instrument"))
            .when(F.col("date").isNull() | parse_iso_date(F.col("date")).isNull(), F.lit("bad_date"))
            .when(sym != F.upper(F.regexp_replace(sym, r"^\s+|\s+\z", "")), F.lit("symbol_not_canonical")))


def symbology_anomalies(symbology: DataFrame) -> DataFrame:
    """Symbology rows with a problem and the first reason that applies."""
    return (symbology.select("raw_symbol", "instrument_id", "date", anomaly_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def bars_without_symbology(bars_raw: DataFrame, bars_typed_date: Column,
                           symbology: DataFrame, broadcast_rows: int = 5_000_000) -> DataFrame:
    """Raw bars whose (symbol, instrument, trade date) has no symbology row.

    An anti join on three keys; bars with a NULL key are not reported.  The
    symbology side is deduplicated first, after it is dealt out by key, as one
    small file can hold millions of rows.  It is broadcast when its size is
    checked to be small, so the bars are not shuffled.
    """
    b = (bars_raw.select("source_file", "ts_event", "symbol", "instrument_id",
                         bars_typed_date.alias("trade_date"))
         .filter(F.col("symbol").isNotNull() & F.col("instrument_id").isNotNull()
                 & F.col("trade_date").isNotNull()))
    s = (symbology.select(F.col("raw_symbol").alias("symbol"), "instrument_id",
                          parse_iso_date(F.col("date")).alias("trade_date"))
         .filter(F.col("trade_date").isNotNull())
         .repartition("symbol", "instrument_id", "trade_date").distinct())
    s = bounded_broadcast(s, broadcast_rows)
    return b.join(s, on=["symbol", "instrument_id", "trade_date"], how="left_anti").select(
        "source_file", "ts_event", "symbol", "instrument_id", "trade_date")

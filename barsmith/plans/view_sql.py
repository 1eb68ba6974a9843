"""SQL bodies of the published views.

Persistent views are stored queries, so they are written in Spark SQL over
the catalog tables of the layer below.  They state the same results as the
DataFrame jobs (tests compare the two).  Indicators need windows over whole
series, which SQL alone would put into one task each, so their view reads a
table that the build fills.  Placeholders such as ``{raw}`` are the namespaces
the views read from.
"""

CONTINUOUS_BARS_VIEW = """
WITH typed AS (
  SELECT try_cast(ts_event AS TIMESTAMP_NTZ) AS event_timestamp,
         CAST(rtype AS INT) AS record_type, CAST(publisher_id AS INT) AS publisher_id,
         CAST(instrument_id AS BIGINT) AS instrument_id,
         try_cast(open AS DECIMAL(10,2)) AS open_price, try_cast(high AS DECIMAL(10,2)) AS high_price,
         try_cast(low AS DECIMAL(10,2)) AS low_price, try_cast(close AS DECIMAL(10,2)) AS close_price,
         CAST(volume AS BIGINT) AS volume, symbol AS raw_symbol
  FROM {raw}.ohlcv_1m),
bars AS (
  SELECT *, to_date(event_timestamp) AS trade_date, hour(event_timestamp) AS hour_of_day FROM typed),
totals AS (
  SELECT trade_date, raw_symbol, sum(volume) AS daily_volume FROM bars GROUP BY trade_date, raw_symbol),
winners AS (
  SELECT trade_date, raw_symbol
  FROM (SELECT *, max(daily_volume) OVER (PARTITION BY trade_date) AS top FROM totals)
  WHERE daily_volume = top AND raw_symbol IS NOT NULL AND trade_date IS NOT NULL)
SELECT b.* FROM bars b LEFT SEMI JOIN winners w
  ON b.trade_date = w.trade_date AND b.raw_symbol = w.raw_symbol
"""

CONTRACT_DIMENSION_VIEW = """
SELECT raw_symbol, instrument_id,
  CASE WHEN date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
       THEN CAST(try_to_timestamp(date, 'yyyy-MM-dd') AS DATE) END AS valid_date,
  substring(raw_symbol, 1, 2) AS underlying_symbol,
  CASE WHEN length(raw_symbol) >= 4 THEN substring(raw_symbol, 3, 1) END AS contract_month_code,
  CASE WHEN length(raw_symbol) >= 5 THEN substring(raw_symbol, 4, 1) END AS contract_year_code,
  CASE WHEN raw_symbol LIKE '%-%' THEN 'SPREAD' ELSE 'OUTRIGHT' END AS contract_type,
  CASE substring(raw_symbol, 3, 1)
    WHEN 'F' THEN 'January' WHEN 'G' THEN 'February' WHEN 'H' THEN 'March'
    WHEN 'J' THEN 'April' WHEN 'K' THEN 'May' WHEN 'M' THEN 'June'
    WHEN 'N' THEN 'July' WHEN 'Q' THEN 'August' WHEN 'U' THEN 'September'
    WHEN 'V' THEN 'October' WHEN 'X' THEN 'November' WHEN 'Z' THEN 'December'
    ELSE 'Unknown' END AS contract_month_name
FROM {raw}.symbology
WHERE startswith(raw_symbol, 'NQ')
"""

TECHNICAL_INDICATORS_VIEW = "SELECT * FROM {intermediate}.technical_indicator_rows"

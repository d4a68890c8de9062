"""DuckDB reference queries for the bar-table reports in :mod:`tallyhouse.plans.market_data`."""

FIND_BAR_GAPS = """
    WITH days AS (
        SELECT asof_date, row_number() OVER (ORDER BY asof_date) AS day_no
        FROM (SELECT DISTINCT asof_date FROM stored_bars)
    ),
    spans AS (
        SELECT symbol, min(asof_date) AS first_day, max(asof_date) AS last_day
        FROM stored_bars GROUP BY symbol
    ),
    missed AS (
        SELECT symbol, asof_date,
               day_no - row_number() OVER (PARTITION BY symbol ORDER BY asof_date) AS run
        FROM spans JOIN days ON asof_date BETWEEN first_day AND last_day
        ANTI JOIN stored_bars USING (symbol, asof_date)
    )
    SELECT symbol, min(asof_date) AS gap_start, max(asof_date) AS gap_end, count(*) AS missing_days
    FROM missed GROUP BY symbol, run"""

AUDIT_BAR_QUALITY = """
    WITH pairs AS (
        SELECT asof_date, symbol, count(*) AS copies, count(DISTINCT b) AS versions
        FROM stored_bars b GROUP BY ALL
    )
    SELECT asof_date, symbol, finding, count(*) AS row_count
    FROM (
        SELECT asof_date, symbol, unnest([
            CASE WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL
                   OR close_price IS NULL OR volume IS NULL THEN 'missing_number' END,
            CASE WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
                 THEN 'non_positive_price' END,
            CASE WHEN volume < 0 THEN 'negative_volume' END,
            CASE WHEN low_price > high_price OR open_price < low_price OR open_price > high_price
                   OR close_price < low_price OR close_price > high_price THEN 'bad_range' END,
            CASE WHEN versions > 1 THEN 'conflicting' WHEN copies > 1 THEN 'repeated' END
        ]) AS finding
        FROM stored_bars JOIN pairs USING (asof_date, symbol)
    )
    WHERE finding IS NOT NULL GROUP BY ALL"""

WEEKLY_BARS = """
    WITH kept AS (
        SELECT * FROM stored_bars WHERE COLUMNS(*) IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY asof_date, symbol
            ORDER BY volume DESC, close_price DESC, high_price DESC, low_price DESC, open_price DESC
        )
    )
    SELECT date_trunc('week', asof_date)::DATE AS dt, symbol,
           first(open_price ORDER BY asof_date) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, last(close_price ORDER BY asof_date) AS close_price,
           sum(volume) AS volume, count(*) AS trading_days
    FROM kept GROUP BY 1, 2"""

BAR_RETURNS = """
    WITH kept AS (
        SELECT asof_date, symbol, close_price::DOUBLE AS price FROM stored_bars
        WHERE close_price > 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY asof_date, symbol ORDER BY volume DESC NULLS LAST, close_price DESC
        )
    ),
    moves AS (
        SELECT *, (price - lag(price) OVER series) / lag(price) OVER series AS daily_return
        FROM kept WINDOW series AS (PARTITION BY symbol ORDER BY asof_date)
    )
    SELECT asof_date, symbol, daily_return,
           if(count(*) OVER recent = 20, avg(price) OVER recent, NULL) AS mean_close_20,
           if(count(daily_return) OVER recent = 20, stddev_samp(daily_return) OVER recent, NULL)
               AS volatility_20
    FROM moves WINDOW recent AS (PARTITION BY symbol ORDER BY asof_date ROWS 19 PRECEDING)"""

-- uses: build_silver_bars
WITH spans AS (
    SELECT *, row_number() OVER series AS bar_no, lag(close_price) OVER series AS pre_close,
           coalesce(list(daily_return) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []) AS earlier,
           coalesce(list(daily_return) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), []) AS later
    FROM build_silver_bars
    WINDOW series AS (PARTITION BY instrument_id ORDER BY observation_date)
)
SELECT *, CASE WHEN len(earlier) = 5 THEN list_stddev_samp(earlier) END AS volatility_pre_5d,
       CASE WHEN len(later) = 5
            THEN (list_product(list_transform(later, lambda r: 1 + coalesce(r, 0) / 100)) - 1) * 100 END AS return_5d
FROM spans

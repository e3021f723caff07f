-- uses: refreshed_bars, refreshed_rates
WITH bronze_bars AS (FROM refreshed_bars), bronze_rates AS (FROM refreshed_rates)
FROM (${build_gold_features})

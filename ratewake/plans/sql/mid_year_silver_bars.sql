-- uses: mid_year_bars
WITH bronze_bars AS (FROM mid_year_bars)
FROM (${build_silver_bars}) WHERE gate_passed

-- uses: build_silver_bars
SELECT * EXCLUDE (gate_passed) FROM build_silver_bars

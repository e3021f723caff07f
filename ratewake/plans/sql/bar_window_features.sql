-- uses: bars_with_neighbours
SELECT instrument_id, observation_date, pre_close, volatility_pre_5d, return_5d FROM bars_with_neighbours

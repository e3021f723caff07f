-- An expression: the real day that `observation_date` spells, or null.
CASE WHEN regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?')
          AND observation_date >= '0001'
     THEN try_cast(observation_date[1:10] AS DATE) END

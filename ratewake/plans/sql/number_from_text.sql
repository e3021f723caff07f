-- An expression: the finite decimal that `cell` spells, or null.
CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(try_cast(cell AS DOUBLE))
     THEN try_cast(cell AS DOUBLE) END

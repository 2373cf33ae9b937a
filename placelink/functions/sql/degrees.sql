-- Text read as a finite decimal number with six decimals; null if it is none.
CASE WHEN regexp_full_match($text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast($text AS DOUBLE))
    THEN try_cast(coalesce(round(try_cast($text AS DECIMAL(38, 20)), 6)::VARCHAR, $text) AS DOUBLE)
END

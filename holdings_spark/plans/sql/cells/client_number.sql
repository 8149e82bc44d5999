-- The whole number in the cell client_text.
CASE WHEN regexp_full_match(client_text, {{number_pattern}})
      AND try_cast(client_text AS DECIMAL(38, 18)) % 1 = 0
     THEN try_cast(try_cast(client_text AS DECIMAL(38, 18)) AS BIGINT)
END

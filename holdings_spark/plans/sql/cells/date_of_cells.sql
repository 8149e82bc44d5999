-- The snapshot date of the cells y, m and d.
CASE WHEN regexp_full_match(y, '[0-9]{4}') AND y <> '0000'
      AND regexp_full_match(split_part(m, '.', 1)[:2], '[0-9]+')
      AND regexp_full_match(split_part(d, '.', 1)[:2], '[0-9]+')
     THEN try(make_date(y::INT, split_part(m, '.', 1)[:2]::INT, split_part(d, '.', 1)[:2]::INT))
END

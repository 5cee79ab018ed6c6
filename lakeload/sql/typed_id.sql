-- Text as an id, or null.
CASE WHEN regexp_full_match({{stripped $1}}, '[+-]?(\d+\.?\d*|\.\d+)')
     THEN TRY_CAST(regexp_replace({{stripped $1}}, '(\d*)\.\d*', '0\1') AS BIGINT) END

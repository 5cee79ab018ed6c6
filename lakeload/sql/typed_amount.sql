-- Text as an amount of money, or null.
CASE WHEN regexp_full_match({{stripped $1}}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     THEN TRY_CAST(TRY_CAST({{stripped $1}} AS DECIMAL(38, 18)) AS DECIMAL(18, 2)) END

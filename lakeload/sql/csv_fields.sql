-- The fields of line_text under a delimiter, unquoted, with empty ones as null.
list_transform(
    regexp_extract_all(line_text || '$1', '(?s)("(?:[^"\\]|\\.)*"|[^$1]*)$1', 1),
    lambda field: nullif(
        CASE WHEN starts_with(field, '"') THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g')
             ELSE field END,
        ''))

-- Text as a date, or null. A missing month or day is 1.
CASE WHEN regexp_full_match({{stripped $1}}, '(?s)\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?')
          AND NOT starts_with({{stripped $1}}, '0000')
     THEN TRY_CAST(regexp_extract({{stripped $1}} || '-1-1', '^\d+-\d+-\d+') AS DATE) END

-- The non-blank lines of the JSON feed, with the object of those that are one.
SELECT *, CASE WHEN json_valid(line_text) AND starts_with({{stripped line_text}}, '{')
               THEN line_text END AS object
FROM json_feed WHERE {{stripped line_text}} <> ''

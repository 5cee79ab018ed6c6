SELECT 'statistic' AS section, 'rows' AS entry_name, CAST(count(*) AS VARCHAR) AS entry_value
FROM customer_updates
UNION ALL
VALUES ('detail', 'type', 'external'), ('detail', 'format', 'orc'),
       ('property', 'change_feed', 'true')

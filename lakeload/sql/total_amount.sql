-- The sum of a group's amounts.
CAST(sum(amount) AS DECIMAL(28, 2))

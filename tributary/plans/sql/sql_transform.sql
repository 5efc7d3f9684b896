-- The configured transform: drop delete records.
SELECT * FROM order_changes WHERE op <> 'D'

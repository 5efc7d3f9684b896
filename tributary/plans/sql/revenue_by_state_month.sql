-- Revenue by destination state and order month.
SELECT destinationstate, CASE WHEN length(orderdate) >= 7 THEN substr(orderdate, 1, 7) END AS month,
       COUNT(*) AS lines,
       SUM(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN CAST(price AS DOUBLE) * quantity END) AS revenue
FROM silver_orders
GROUP BY destinationstate, CASE WHEN length(orderdate) >= 7 THEN substr(orderdate, 1, 7) END

-- Lines and revenue per destination state at the end of each month of 2024.
WITH months AS (
  SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS ends
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS r(m)
), latest AS (
  SELECT month, l.*
  FROM months JOIN log_snapshots s ON s.made_current_at < ends JOIN order_log l ON l.snapshot_id = s.snapshot_id
  QUALIFY row_number() OVER (
    PARTITION BY month, invoiceid, itemid
    ORDER BY made_current_at DESC, l.snapshot_id DESC, category DESC NULLS LAST, price DESC NULLS LAST,
      quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST,
      shippingtype DESC NULLS LAST, referral DESC NULLS LAST, deleted DESC) = 1
)
SELECT month, destinationstate, count(*) AS lines, sum(CAST(price AS DOUBLE) * quantity) AS revenue
FROM latest
WHERE NOT deleted
GROUP BY month, destinationstate

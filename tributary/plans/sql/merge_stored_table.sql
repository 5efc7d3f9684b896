-- The current-state table after a merge with a delete, a conditional partial update and an insert.
WITH newest AS (
  SELECT * REPLACE (CAST(price AS FLOAT) AS price)
  FROM order_changes
  QUALIFY row_number() OVER (
    PARTITION BY invoiceid, itemid
    ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC, landing_file DESC, op DESC,
      category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST,
      destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) = 1
), judged AS (
  SELECT t.*, s.op, s.invoiceid IS NOT NULL
      AND (t.price IS DISTINCT FROM s.price OR t.category IS DISTINCT FROM s.category) AS updated,
    s.price AS new_price, s.category AS new_category, s.destinationstate AS new_state
  FROM silver_orders t LEFT JOIN newest s ON t.invoiceid = s.invoiceid AND t.itemid = s.itemid
)
SELECT invoiceid, itemid, CASE WHEN updated THEN new_category ELSE category END AS category,
  CASE WHEN updated THEN new_price ELSE price END AS price, quantity, orderdate,
  nullif(CASE WHEN updated THEN new_state ELSE destinationstate END, '') AS destinationstate, shippingtype, referral
FROM judged
WHERE op IS DISTINCT FROM 'D'
UNION ALL
SELECT invoiceid, itemid, category, price, quantity, orderdate, nullif(destinationstate, ''), shippingtype, referral
FROM newest s
WHERE op <> 'D' AND NOT EXISTS (
  SELECT 1 FROM silver_orders t WHERE t.invoiceid = s.invoiceid AND t.itemid = s.itemid)

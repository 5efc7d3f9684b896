-- The current-state table plus every change record projected to its columns.
SELECT invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral
FROM silver_orders
UNION ALL
SELECT invoiceid, itemid, category, CAST(price AS FLOAT), quantity, orderdate, NULLIF(destinationstate, ''),
       shippingtype, referral
FROM order_changes

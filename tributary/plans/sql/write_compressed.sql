-- The current-state table written with zstd and read back: the same rows.
SELECT invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral
FROM silver_orders

-- Change records in the declared target layout.
SELECT invoiceid, itemid, category, CAST(price AS FLOAT) AS price, quantity, orderdate, destinationstate, shippingtype, referral
FROM order_changes

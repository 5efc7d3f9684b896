-- The nine business columns of every change.
SELECT invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral FROM order_changes

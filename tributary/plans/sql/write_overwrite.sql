-- The table replaced by the newest change per key (empty partition values read back as null).
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST, file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes)
SELECT invoiceid, itemid, category, CAST(price AS FLOAT) AS price, quantity, orderdate,
       NULLIF(destinationstate, '') AS destinationstate, shippingtype, referral
FROM r WHERE rn = 1

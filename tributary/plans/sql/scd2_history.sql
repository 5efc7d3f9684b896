-- Versioned history per key with validity intervals.
WITH tc AS (SELECT * FROM order_changes WHERE replicadmstimestamp IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid, replicadmstimestamp ORDER BY file_modified DESC NULLS LAST,
        landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
        quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST,
        shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM tc),
v AS (SELECT * FROM r WHERE rn = 1)
SELECT invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral,
       replicadmstimestamp AS valid_from,
       LEAD(replicadmstimestamp) OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp) AS valid_to,
       op = 'D' AS is_deleted
FROM v

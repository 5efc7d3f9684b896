-- Every change with the version of its line that held when it happened.
WITH versions AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid, replicadmstimestamp
             ORDER BY file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST,
                      category DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST, shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn
    FROM order_changes WHERE replicadmstimestamp IS NOT NULL) x
  WHERE rn = 1),
spans AS (
  SELECT *, LEAD(replicadmstimestamp) OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp) AS until
  FROM versions)
SELECT c.op, c.replicadmstimestamp, c.invoiceid, c.itemid, c.category, c.price, c.quantity, c.orderdate, c.destinationstate, c.shippingtype, c.referral,
       v.replicadmstimestamp AS held_from,
       CASE WHEN v.replicadmstimestamp IS NOT NULL THEN COALESCE(v.op = 'D', FALSE) END AS held_deleted,
       v.category AS held_category, v.price AS held_price, v.quantity AS held_quantity, v.orderdate AS held_orderdate, v.destinationstate AS held_destinationstate, v.shippingtype AS held_shippingtype, v.referral AS held_referral
FROM order_changes c LEFT JOIN spans v
  ON c.invoiceid IS NOT DISTINCT FROM v.invoiceid AND c.itemid IS NOT DISTINCT FROM v.itemid
 AND c.replicadmstimestamp > v.replicadmstimestamp AND (v.until IS NULL OR c.replicadmstimestamp <= v.until)

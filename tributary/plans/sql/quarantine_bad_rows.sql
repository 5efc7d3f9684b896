-- Change records breaking the declared rules, with reason codes.
WITH r AS (SELECT *, list_sort(list_distinct(list_filter([
    CASE WHEN invoiceid IS NULL THEN 'null_invoiceid' END, CASE WHEN itemid IS NULL THEN 'null_itemid' END, CASE WHEN category IS NULL THEN 'null_category' END, CASE WHEN price IS NULL THEN 'null_price' END, CASE WHEN quantity IS NULL THEN 'null_quantity' END, CASE WHEN orderdate IS NULL THEN 'null_orderdate' END,
    CASE WHEN destinationstate IS NULL THEN 'null_destinationstate' END, CASE WHEN shippingtype IS NULL THEN 'null_shippingtype' END, CASE WHEN referral IS NULL THEN 'null_referral' END,
    CASE WHEN destinationstate = '' THEN 'empty_destinationstate' END,
    CASE WHEN orderdate IS NOT NULL AND NOT (regexp_full_match(orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(orderdate, '%Y-%m-%d') IS NOT NULL) THEN 'bad_orderdate' END,
    CASE WHEN replicadmstimestamp IS NULL THEN 'null_replicadmstimestamp' END], lambda x: x IS NOT NULL))) AS reasons
  FROM order_changes)
SELECT * FROM r WHERE len(reasons) > 0

-- Ten keys with most change records.
WITH c AS (SELECT invoiceid, itemid, COUNT(*) AS changes FROM order_changes GROUP BY invoiceid, itemid)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY changes DESC, invoiceid, itemid) AS INTEGER) AS rank, invoiceid, itemid, changes,
       changes / (SELECT COUNT(*) FROM order_changes) AS share
FROM c ORDER BY changes DESC, invoiceid, itemid LIMIT 10

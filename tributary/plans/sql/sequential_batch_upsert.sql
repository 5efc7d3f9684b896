-- Replay of the recorded batches and then the unrecorded files into an empty table.
WITH led AS (SELECT DISTINCT batch_id, path, modification_time FROM load_ledger WHERE job_name = 'orders_raw_to_silver'),
src AS (SELECT * FROM landing_files WHERE starts_with(path, '/landing/orders/raw/') AND ends_with(path, '.csv')
             AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
             AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')),
pend AS (SELECT 9223372036854775807 AS batch_id, s.path, s.modification_time FROM src s
         WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.job_name = 'orders_raw_to_silver' AND l.path = s.path
                           AND l.modification_time = s.modification_time AND l.length = s.length)),
b AS (SELECT * FROM led UNION SELECT * FROM pend),
tagged AS (SELECT c.*, b.batch_id FROM order_changes c JOIN b ON c.landing_file = b.path AND c.file_modified = b.modification_time),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST,
        file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST,
        price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST,
        shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM tagged),
bw AS (SELECT * FROM r WHERE rn = 1),
fin AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY batch_id DESC) AS rn2 FROM bw)
SELECT invoiceid, itemid, category, CAST(price AS FLOAT) AS price, quantity, orderdate, destinationstate, shippingtype, referral
FROM fin WHERE rn2 = 1

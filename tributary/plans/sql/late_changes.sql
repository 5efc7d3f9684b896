-- Changes that arrived after a newer change of the same key.
WITH tc AS (SELECT * FROM order_changes WHERE replicadmstimestamp IS NOT NULL),
x AS (SELECT r.invoiceid, r.itemid, r.replicadmstimestamp, r.landing_file, r.file_modified,
             (SELECT MAX(s.replicadmstimestamp) FROM tc s WHERE s.invoiceid = r.invoiceid AND s.itemid = r.itemid
                AND s.file_modified < r.file_modified) AS newer_seen
      FROM tc r)
SELECT * FROM x WHERE newer_seen > replicadmstimestamp

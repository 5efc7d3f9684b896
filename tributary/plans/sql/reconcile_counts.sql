-- Copy-on-write table against the log's current state, counted by key.
WITH st AS (SELECT invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral FROM (
  SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.invoiceid, l.itemid ORDER BY s.made_current_at DESC, s.snapshot_id DESC,
         l.deleted DESC, l.category DESC NULLS LAST, l.price DESC NULLS LAST, l.quantity DESC NULLS LAST,
         l.orderdate DESC NULLS LAST, l.destinationstate DESC NULLS LAST, l.shippingtype DESC NULLS LAST,
         l.referral DESC NULLS LAST) AS rn
  FROM order_log l JOIN log_snapshots s ON l.snapshot_id = s.snapshot_id ) x
WHERE rn = 1 AND NOT deleted),
t AS (SELECT DISTINCT * FROM silver_orders),
j AS (SELECT COALESCE(t.invoiceid, st.invoiceid) AS invoiceid, COALESCE(t.itemid, st.itemid) AS itemid,
             t.invoiceid IS NOT NULL AS in_t, st.invoiceid IS NOT NULL AS in_s,
             (t.category IS NOT DISTINCT FROM st.category AND t.price IS NOT DISTINCT FROM st.price
              AND t.quantity IS NOT DISTINCT FROM st.quantity AND t.orderdate IS NOT DISTINCT FROM st.orderdate
              AND t.destinationstate IS NOT DISTINCT FROM st.destinationstate
              AND t.shippingtype IS NOT DISTINCT FROM st.shippingtype
              AND t.referral IS NOT DISTINCT FROM st.referral) AS same
      FROM t FULL JOIN st ON t.invoiceid = st.invoiceid AND t.itemid = st.itemid),
k AS (SELECT invoiceid, itemid, bool_or(in_t) AS in_t, bool_or(in_s) AS in_s, bool_and(same) AS same
      FROM j GROUP BY invoiceid, itemid)
SELECT COUNT(*) FILTER (WHERE in_t AND NOT in_s) AS only_in_silver,
       COUNT(*) FILTER (WHERE in_s AND NOT in_t) AS only_in_log,
       COUNT(*) FILTER (WHERE in_t AND in_s AND same) AS equal,
       COUNT(*) FILTER (WHERE in_t AND in_s AND NOT same) AS differing
FROM k

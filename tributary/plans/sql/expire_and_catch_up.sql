-- What each consumer has missed since it last read the change log.
WITH consumers(consumer, moment) AS (
  VALUES ('audit', TIMESTAMP '2024-04-01 00:00:00'), ('gold', TIMESTAMP '2024-09-13 00:00:00')
), missed AS (
  SELECT consumer, made_current_at, l.*
  FROM consumers JOIN log_snapshots s ON s.made_current_at > moment JOIN order_log l ON l.snapshot_id = s.snapshot_id
  QUALIFY row_number() OVER (
    PARTITION BY consumer, invoiceid, itemid
    ORDER BY made_current_at DESC, l.snapshot_id DESC, category DESC NULLS LAST, price DESC NULLS LAST,
      quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST,
      shippingtype DESC NULLS LAST, referral DESC NULLS LAST, deleted DESC) = 1
)
SELECT consumer, snapshot_id, invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype,
  referral, deleted
FROM missed

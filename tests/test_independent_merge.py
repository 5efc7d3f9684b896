"""The upsert and the delete-honouring merge against DuckDB's own MERGE INTO."""

import pytest

from rowcompare import assert_same_rows, data_dir
from tributary.plans import table_jobs

WINNERS = """
CREATE OR REPLACE TEMP TABLE w AS
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC NULLS LAST,
      file_modified DESC NULLS LAST, landing_file DESC NULLS LAST, op DESC NULLS LAST, category DESC NULLS LAST,
      price DESC NULLS LAST, quantity DESC NULLS LAST, orderdate DESC NULLS LAST, destinationstate DESC NULLS LAST,
      shippingtype DESC NULLS LAST, referral DESC NULLS LAST) AS rn FROM order_changes) x WHERE rn = 1
"""

SET = """category = s.category, price = CAST(s.price AS FLOAT), quantity = s.quantity, orderdate = s.orderdate,
         destinationstate = s.destinationstate, shippingtype = s.shippingtype, referral = s.referral"""
INSERT = """INSERT (invoiceid, itemid, category, price, quantity, orderdate, destinationstate, shippingtype, referral)
            VALUES (s.invoiceid, s.itemid, s.category, CAST(s.price AS FLOAT), s.quantity, s.orderdate,
                    s.destinationstate, s.shippingtype, s.referral)"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,clauses", [
    ("cdc_upsert", f"WHEN MATCHED THEN UPDATE SET {SET} WHEN NOT MATCHED THEN {INSERT}"),
    ("cdc_apply_deletes", f"WHEN MATCHED AND s.op = 'D' THEN DELETE WHEN MATCHED THEN UPDATE SET {SET} "
                          f"WHEN NOT MATCHED AND s.op <> 'D' THEN {INSERT}"),
])
def test_merge_matches_duckdb_merge_into(spark, duck_for, scale, job, clauses):
    root = data_dir(scale)
    con = duck_for(root)
    con.execute(WINNERS)
    con.execute("CREATE OR REPLACE TEMP TABLE t AS SELECT * FROM silver_orders")
    con.execute(f"MERGE INTO t USING w AS s ON t.invoiceid = s.invoiceid AND t.itemid = s.itemid {clauses}")
    want = con.execute("SELECT * FROM t")
    assert_same_rows(getattr(table_jobs, job)(spark, root), want)

import glob
import os
import tempfile

import duckdb
import pytest

from tributary.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tributary-tests-")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
                                        "spark.sql.warehouse.dir": os.path.join(work, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_for():
    cache = {}

    def connect(root: str):
        if root not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for f in glob.glob(os.path.join(root, "*.parquet")):
                name = os.path.basename(f)[: -len(".parquet")]
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
            cache[root] = con
        return cache[root]

    return connect


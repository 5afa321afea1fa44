import os
import time
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root(scale: str) -> str:
    """Folder of one scale of the shared test tables; the base folder comes from TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


TABLES = (
    "gtfs_routes", "gtfs_stops", "gtfs_trips", "gtfs_stop_times", "gtfs_calendar",
    "gtfs_calendar_dates", "gtfs_rt_stop_updates", "rt_feed_payloads", "route_scope",
)


@pytest.fixture(scope="session")
def spark():
    from headway.session import local_session

    session = local_session("headway-tests", cores="4", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def normalize(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(Decimal("0.01"))
    if isinstance(value, float) and value == int(value):
        return int(value)
    return value


def rows_of_spark(df):
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def rows_of_duckdb(con, sql):
    return Counter(tuple(normalize(v) for v in row) for row in con.sql(sql).fetchall())


def duckdb_over(root: str):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con

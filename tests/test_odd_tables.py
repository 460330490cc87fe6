"""Every job family runs on the small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from tabulo.plans import cars, pupils


@pytest.fixture(scope="module")
def odd():
    from tests.conftest import data_root
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_odd_dedupe_counts_every_row(spark, odd):
    rows = cars.car_runs_dedupe(spark, odd).collect()
    assert sum(r["copies"] for r in rows) == cars.car_runs(spark, odd).count()


@pytest.fixture(scope="module")
def odd_duck(odd):
    import duckdb

    from tests.conftest import TABLES
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    yield con
    con.close()

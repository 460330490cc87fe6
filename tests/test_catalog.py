"""Namespaces and tables: publish once, managed against external drops, reset."""

import uuid

import pytest

from tabulo.plans import cars, pupils
from tabulo.sources import catalog


def _ns():
    return "t_" + uuid.uuid4().hex[:8]


def test_ensure_namespace_twice(spark):
    ns = _ns()
    assert catalog.ensure_namespace(spark, ns).collect()[0]["existed"] is False
    assert catalog.ensure_namespace(spark, ns).collect()[0]["existed"] is True


def test_publish_once_then_leave_untouched(spark, sf0001):
    ns = _ns()
    first = {r["table_name"]: r for r in cars.car_split_publish_once(spark, sf0001, ns).collect()}
    second = {r["table_name"]: r for r in cars.car_split_publish_once(spark, sf0001, ns).collect()}
    assert all(r["written"] for r in first.values()) and not any(r["written"] for r in second.values())
    assert {k: r["row_count"] for k, r in first.items()} == {k: r["row_count"] for k, r in second.items()}
    assert first["car_all"]["row_count"] == first["car_trn"]["row_count"] + first["car_tst"]["row_count"]
    desc = catalog.describe_table(spark, f"{ns}.car_all").collect()
    assert {r["table_type"] for r in desc} == {"EXTERNAL"}


def test_occupied_path_is_an_error(spark, sf0001):
    ns = _ns()
    catalog.ensure_namespace(spark, ns)
    path = catalog.namespace_location(spark, ns) + "/external/orphan"
    df = pupils.pupils(spark, sf0001)
    df.write.parquet(path)
    with pytest.raises(catalog.OccupiedPathError):
        catalog.publish_external(df, f"{ns}.orphan", path)


def test_save_managed_fails_when_taken(spark, sf0001):
    ns = _ns()
    pupils.pupils_save_managed(spark, sf0001, ns, "p")
    with pytest.raises(Exception):
        pupils.pupils_save_managed(spark, sf0001, ns, "p")
    assert spark.table(f"{ns}.p").count() == pupils.pupils(spark, sf0001).count()


def test_drop_and_reset(spark, sf0001):
    ns = _ns()
    pupils.pupils_save_managed(spark, sf0001, ns, "m")
    pupils.pupils_publish_external(spark, sf0001, ns, "e1")
    pupils.pupils_publish_external(spark, sf0001, ns, "e2")
    names = [f"{ns}.m", f"{ns}.e1", f"{ns}.e2", f"{ns}.absent"]
    dropped = {r["table_name"]: r for r in catalog.drop_tables(spark, names[:2] + names[3:]).collect()}
    assert dropped[f"{ns}.m"]["files_left"] is False and dropped[f"{ns}.e1"]["files_left"] is True
    assert dropped[f"{ns}.absent"]["dropped"] is False
    assert [r["table_name"] for r in catalog.list_tables(spark, ns).collect()] == ["e2"]
    reset = catalog.reset_namespace(spark, ns).collect()
    assert [(r["table_name"], r["table_type"], r["files_removed"]) for r in reset] == [("e2", "EXTERNAL", True)]
    assert not catalog.namespace_exists(spark, ns)
    assert catalog.reset_namespace(spark, ns).collect() == []

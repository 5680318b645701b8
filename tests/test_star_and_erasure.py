"""Star schema loads and customer erasure, each run twice."""

import uuid

import pytest

from tankline.operators.gates import add_rejection_reasons
from tankline.operators.keys import keyed_dimension
from tankline.operators.transform import SpecError
from tankline.plans import ticket_star, value_sql
from tankline.session import scratch_path

from .conftest import assert_same_rows


@pytest.fixture
def name():
    return f"t_{uuid.uuid4().hex[:8]}"


def test_star_facts(spark, sf, duck):
    star = ticket_star.ticket_star_load(spark, sf)
    own = [c for c in star.columns if not c.endswith("_key")]
    assert_same_rows(star, duck, value_sql.TICKET_STAR_FACTS_SQL, own)
    for key, value in (("carrier_key", "carrier_id"), ("vessel_key", "vessel_id"), ("date_key", "transaction_date")):
        pairs, keys, values = (star.select(*c).distinct().count() for c in ((key, value), (key,), (value,)))
        assert pairs == keys == values


def test_second_star_load_keeps_keys(spark, sf, name):
    read = lambda t: spark.read.parquet(f"{sf}/{t}.parquet")
    carriers, vessels, lines = read("carrier_master"), read("vessel_master"), read("ticket_loaded").dropDuplicates(["ticket_id", "transaction_id"])
    folder, lines = scratch_path(spark, "star"), lines.where("transaction_date is not null").cache()
    some = carriers.where("hash(carrier_id) % 2 = 0")
    first = ticket_star.run_star_load(lines.where("month <= 6"), some, vessels, name, folder)
    assert sum(first.values()) == lines.where("month <= 6").count() and first["orphans"] > 0
    reasons = {x for r in spark.table(f"{name}_orphans").select("rejection_reasons").distinct().collect() for x in r[0]}
    assert "referential_integrity_carrier_id" in reasons
    keys = {t: set(map(tuple, spark.table(f"{name}_{t}").select(v, k).collect()))
            for t, v, k in (("carriers", "carrier_id", "carrier_key"), ("ports", "port", "port_key"), ("dates", "date", "date_key"))}
    second = ticket_star.run_star_load(lines, carriers, vessels, name, folder)
    assert sum(second.values()) == lines.count() and second["orphans"] < lines.count()
    for t, v, k in (("carriers", "carrier_id", "carrier_key"), ("ports", "port", "port_key"), ("dates", "date", "date_key")):
        now = set(map(tuple, spark.table(f"{name}_{t}").select(v, k).collect()))
        assert keys[t] <= now and len({x for x, _ in now}) == len({y for _, y in now}) == len(now)
    assert ticket_star.read_star(spark, name).count() == second["facts"]


def test_keys_of_new_gone_and_null_values(spark):
    table = lambda *rows: spark.createDataFrame(rows, "v string, a int")
    first = keyed_dimension(table(("x", 1), (None, 2), ("y", 3)), "v", "k").cache()
    assert sorted(r["k"] for r in first.collect()) == [1, 2, 3]
    second = {r["v"]: (r["a"], r["k"]) for r in keyed_dimension(table(("z", 9), ("x", 7), (None, 2)), "v", "k", first).collect()}
    old = {r["v"]: r["k"] for r in first.collect()}
    assert second == {"x": (7, old["x"]), None: (2, old[None]), "y": (3, old["y"]), "z": (9, 4)}


def test_reasons_name_foreign_key_gates_in_order(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "a"), (2, None), (1, "a")], "n int, k string")
    masters = {"m": spark.createDataFrame([("a",), ("a",), (None,)], "id string")}
    gates = [{"type": "referential_integrity", "check_table": "m", "foreign_key": "k", "reference_key": "id"}, {"type": "not_null", "column": "n"}]
    got = sorted(tuple(r["rejection_reasons"]) for r in add_rejection_reasons(rows, gates, masters).collect())
    assert got == [(), (), ("not_null_n",), ("referential_integrity_k",)]
    with pytest.raises(SpecError, match="not supplied"):
        add_rejection_reasons(rows, gates)

"""Removal that spreads, against a plain Python version on random made-up models."""

import random

from wattlake.operators import model as m
from wattlake.operators.cascade import ENDS, lost_with, remove_with_dependents


def plainly(entities, names):
    """All that goes, by repeated search over the whole model."""
    relations = {e for e in entities if e[0] in ENDS}
    ends = {(cls, e[1][i], side, e) for e in relations for i, cls, side in ENDS[e[0]]}
    had = {end[:3] for end in ends}
    gone = {n for n in names if (n[0], (n[1],)) in entities}
    while True:
        alive = {e for e in relations if not any((cls, name) in gone for cls, name, _, r in ends if r == e)}
        have = {end[:3] for end in ends if end[3] in alive}
        more = {end[:2] for end in had - have} - gone
        if not more:
            return {(cls, (name,)) for cls, name in gone} | (relations - alive)
        gone |= more


def entities_of(relations):
    return set(relations) | {(cls, (r[1][i],)) for r in relations for i, cls, _ in ENDS[r[0]]}


def test_a_fuel_takes_along_what_lives_on_it(spark):
    relations = [("node__to_unit", ("gas", "plant")), ("unit__to_node", ("plant", "power")), ("node__to_unit", ("gas", "mixed")),
                 ("node__to_unit", ("bio", "mixed")), ("unit__to_node", ("mixed", "heat")), ("link", ("power", "elec", "island")),
                 ("node__to_unit", ("island", "pump")), ("unit__to_node", ("pump", "heat"))]
    entities = spark.createDataFrame([(c, list(b)) for c, b in entities_of(relations)] + [("node", ["alone"])], m.ENTITY_SCHEMA)
    names = spark.createDataFrame([("node", "gas"), ("node", "missing"), ("node", "gas")], "cls string, name string")
    steps = {(r.cls, "-".join(r.byname)): r.step for r in lost_with(spark, entities, names).collect()}
    # The plant goes; power and the island stay linked to each other.
    assert steps == {("node", "gas"): 0, ("node__to_unit", "gas-plant"): 1, ("node__to_unit", "gas-mixed"): 1, ("unit", "plant"): 1,
                     ("unit__to_node", "plant-power"): 2}
    values = spark.createDataFrame([("unit", [u], "p", "Base", "float", None, None, None, 1.0, None) for u in ("plant", "mixed")], m.VALUE_SCHEMA)
    kept = remove_with_dependents(spark, m.Model(entities, values), names)
    assert [r.byname for r in kept.values.collect()] == [["mixed"]] and kept.entities.count() == entities.count() - len(steps)
    assert lost_with(spark, entities, names.limit(0)).count() == 0


def test_same_as_plain_search(spark):
    pick = random.Random(5)
    for size in (12, 30):
        relations = set()
        for _ in range(size):
            cls = pick.choice(sorted(ENDS))
            names = {i: f"{c[0]}{pick.randrange(size // 2)}" for i, c, _ in ENDS[cls]}
            relations.add((cls, tuple(names.get(i, "x") for i in range(3 if cls == "link" else 2))))
        entities = entities_of(relations)
        dropped = [(e[0], e[1][0]) for e in sorted(entities) if len(e[1]) == 1][::6]
        got = lost_with(spark, spark.createDataFrame([(c, list(b)) for c, b in entities], m.ENTITY_SCHEMA),
                        spark.createDataFrame(dropped, "cls string, name string")).collect()
        assert {(r.cls, tuple(r.byname)) for r in got} == plainly(entities, dropped) and len(got) == len({(r.cls, tuple(r.byname)) for r in got})

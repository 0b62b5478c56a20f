"""Rules name, scale and complete made-up values."""

from tests.test_assembly import values
from wattlake.operators.rules import RULE_SCHEMA, apply_rules


def applied(spark, rows, rules):
    out = apply_rules(values(spark, rows), spark.createDataFrame(rules, RULE_SCHEMA)).collect()
    assert len(out) == len({(tuple(r.byname), r.parameter, r.region) for r in out})
    return {(r.byname[0], r.parameter, r.region): r.txt or r.num for r in out}


def test_exact_names_win_over_parts_and_defaults(spark):
    rows = [("unit", [n], "cost", 10.0, "BE") for n in ("gas", "gas-CC", "gas-CC-old", "coal")] + [("node", ["gas"], "cost", 10.0, None)]
    rule = lambda match, pattern, factor: ("unit", "cost", match, pattern, None, factor, None, None, None)
    rules = [rule("default", None, 2.0), rule("contains", "gas", 3.0), rule("contains", "gas-CC", 4.0), rule("exact", "gas-CC-old", 5.0)]
    got = applied(spark, rows, rules)
    assert got == {("gas", "cost", "BE"): 30.0, ("gas-CC", "cost", "BE"): 40.0, ("gas-CC-old", "cost", "BE"): 50.0,
                   ("coal", "cost", "BE"): 20.0, ("gas", "cost", None): 10.0}


def test_defaults_fill_gaps_and_names_change(spark):
    rows = [("unit", ["a"], "method", "free", "BE"), ("unit", ["a"], "old", 1.0, "NL"), ("unit", ["b"], "potential", 1.0, None)]
    rules = [("unit", "method", "default", None, None, None, None, "none", "potential"), ("unit", "old", "exact", "a", "new", None, None, None, None)]
    assert applied(spark, rows, rules) == {("a", "method", "BE"): "free", ("a", "method", "NL"): "none", ("a", "new", "NL"): 1.0,
                                           ("b", "potential", None): 1.0}
    assert applied(spark, rows[:1], [("node", "x", "default", None, None, None, 1.0, None, None)]) == {("a", "method", "BE"): "free"}

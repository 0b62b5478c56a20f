"""Secrets in documents: known forms, and strings that pass tests for randomness.

Passwords and tokens that are assigned, access keys and long hexadecimal
strings are found by their form. Other long strings are tested: the encoding
inferred from their characters gives an alphabet, over which a random key is
uniform (chi-squared test), without clusters (runs test) and without memory
(serial correlation). How random is random enough depends on the length: short
words pass such tests by luck. So every tested string gets a decoy, as much
ordinary text from its surroundings without the spaces, and each encoding and
length takes the lowest threshold at which decoys are few beside the strings
that pass.

Everything runs on Spark's own expressions. The only thing gathered is a count
per encoding, length band and level: a few hundred rows at any size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import work_dir

ASSIGNED = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
TESTED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings by what their strings look like, the narrowest first, with their alphabets.
ENCODINGS = (("^[0-9a-f]+$", DIGITS + LOWER[:6]), ("^[0-9A-F]+$", DIGITS + UPPER[:6]),
             ("^[A-Z2-7]+$", UPPER + DIGITS[2:8]), ("^[0-9a-z]+$", DIGITS + LOWER),
             ("^[0-9A-Z]+$", DIGITS + UPPER), ("", UPPER + LOWER + DIGITS + "+/"))
LEVELS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3)
SPAN = "array<struct<start:int,end:int,value:string,part:string>>"


def spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end (exclusive, in code points), value and one group of all matches of ``pattern``."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("value"), piece["part"].alias("part"))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNull(), done["spans"])
                        .otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    none = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda done: done["spans"])).otherwise(none)


def randomness(value: str, like: str) -> str:
    """SQL for alphabet size k, length n and p, the chance that a random string looks less random.

    The alphabet is that of the encoding inferred from ``like``. Characters
    outside it make the value fail. Each step of the chain is computed once, as
    the argument of the next.
    """
    forms = " ".join(f"WHEN {like} RLIKE '{form}' THEN '{letters}'" for form, letters in ENCODINGS[:-1])
    chain = f"array(struct(translate({value}, '-_', '+/') AS v, CASE {forms} ELSE '{ENCODINGS[-1][1]}' END AS letters))"
    for step in (
        # Places of the characters in the alphabet, from 1.
        """struct(t.letters, t.v, double(length(t.letters)) AS k, double(length(t.v)) AS n,
             transform(split(t.v, ''), c -> double(locate(c, t.letters))) AS x)""",
        """struct(t.k, t.n, array_contains(t.x, 0D) AS outside,
             aggregate(split(t.letters, ''), 0D, (s, c) -> s + pow(t.n - length(replace(t.v, c, '')), 2)) AS same,
             double(size(filter(t.x, i -> i > t.k / 2))) AS high,
             aggregate(t.x, struct(0D AS runs, 0D AS before), (s, i) -> struct(
               s.runs + if(s.before > 0 AND (i > t.k / 2) = (s.before > t.k / 2), 0D, 1D) AS runs,
               i AS before)).runs AS runs,
             aggregate(t.x, 0D, (s, i) -> s + i) AS total,
             aggregate(t.x, 0D, (s, i) -> s + i * i) AS squares,
             aggregate(t.x, struct(0D AS products, element_at(t.x, -1) AS before), (s, i) -> struct(
               s.products + s.before * i AS products, i AS before)).products AS products)""",
        """struct(t.k, t.n, t.outside, greatest(t.same * t.k / t.n - t.n, 0D) / (t.k - 1) AS chi, 2 / (9 * (t.k - 1)) AS spread,
             2 * t.high * (t.n - t.high) AS mixed, t.runs,
             coalesce(try_divide(t.n * t.products - t.total * t.total,
                                 t.n * t.squares - t.total * t.total), 1D) AS correlation)""",
        # Each test's statistic as a standard normal one.
        """struct(t.k, t.n, array(
             (pow(t.chi, 1 / 3D) - 1 + t.spread) / sqrt(t.spread),
             coalesce(try_divide(t.runs - t.mixed / t.n - 1,
                                 sqrt(greatest(t.mixed * (t.mixed - t.n), 0D) / (t.n - 1)) / t.n), 99D),
             (t.correlation + 1 / (t.n - 1)) * sqrt(t.n),
             if(t.outside, 99D, 0D)) AS z)""",
        # Two-sided tails by their logistic approximation; the worst of three counts three times.
        """struct(int(t.k) AS k, int(t.n) AS n, least(1D, 3 * array_min(transform(t.z, z ->
             2 / (1 + exp(least(1.5976 * abs(z) + 0.07056 * pow(abs(z), 3), 700D)))))) AS p)""",
    ):
        chain = f"transform({chain}, t -> {step})"
    return f"({chain})[0]"


def scan(docs: DataFrame) -> DataFrame:
    """Per row: the document, spans of the known forms, and tested strings with their decoys' results."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    found = (docs.select(F.struct("*").alias("document"))
             .select("document", spans(text, ASSIGNED, 1).alias("assign"), spans(text, ACCESS_KEY).alias("access"),
                     spans(text, HEXADECIMAL).alias("hex"), spans(text, TESTED).alias("tested"))
             .withColumn("assign", F.expr("filter(assign, s -> length(s.part) >= 8)")))
    around = ("concat(substring(document.text, greatest(s.start - 4 * length(s.value), 0) + 1,"
              " least(s.start, 4 * length(s.value))), substring(document.text, s.end + 1, 4 * length(s.value)))")
    decoy = f"left(regexp_replace({around}, '[^A-Za-z0-9+/_-]', ''), length(s.value))"
    return (found.withColumn("tested", F.expr(f"transform(tested, s -> struct(s.start, s.end, s.value, {decoy} AS decoy))"))
            .withColumn("tested", F.expr(f"""transform(tested, s -> struct(s.start, s.end,
                {randomness("s.value", "s.value")} AS own, if(length(s.decoy) >= 20, {randomness("s.decoy", "s.value")}, null) AS decoy))""")))


def band(result: str) -> str:
    """Strings of one alphabet and about one length share a threshold."""
    return f"concat({result}.k, ':', least({result}.n, 127) div 8)"


def thresholds(scanned: DataFrame, false_share: float = 0.05) -> dict[str, float]:
    """Per band the lowest level at which decoys are at most ``false_share`` of the strings that pass."""
    level = lambda r: f"size(filter(array({', '.join(map(str, LEVELS))}), level -> {r}.p >= level))"
    results = scanned.select(F.explode("tested").alias("t")).selectExpr(
        f"explode(array(struct({band('t.own')} AS band, {level('t.own')} AS level, 1 AS own, 0 AS decoy),"
        f" struct({band('t.decoy')} AS band, {level('t.decoy')} AS level, 0 AS own, 1 AS decoy))) AS r")
    counts = (results.select("r.*").filter("band IS NOT NULL AND level > 0").groupBy("band", "level")
              .agg(F.sum("own"), F.sum("decoy")).collect())
    chosen = {}
    for name in {row[0] for row in counts}:
        for i, lowest in enumerate(LEVELS, 1):
            own, decoys = (sum(row[c] for row in counts if row[0] == name and row[1] >= i) for c in (2, 3))
            if own and decoys <= false_share * own:
                chosen[name] = lowest
                break
    return chosen


def with_random(scanned: DataFrame, chosen: dict[str, float]) -> DataFrame:
    """Add ``random``: tested strings that pass their band's threshold and lie outside the known forms."""
    known = "exists(concat(assign, access, hex), b -> b.start < s.end AND s.start < b.end)"
    passes = " OR ".join(f"({band('s.own')} = '{name}' AND s.own.p >= {p})" for name, p in sorted(chosen.items()))
    return scanned.withColumn("random", F.expr(f"filter(tested, s -> ({passes or 'false'}) AND NOT {known})"))


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Spans of secrets in every document.

    ``docs`` needs doc_id and text; other columns are ignored. One row per
    input row: doc_id and the arrays assign, access, hex and random of structs
    with start and end (exclusive, in code points), in order. A null text
    counts as empty and has none. Repeated rows are answered each. An empty
    table gives no rows.
    """
    folder = f"{work_dir(spark)}/secrets-{uuid.uuid4().hex}"
    ends = lambda kind: F.expr(f"transform({kind}, s -> struct(s.start, s.end))").alias(kind)
    scan(docs).select("document.doc_id", ends("assign"), ends("access"), ends("hex"), "tested").write.parquet(folder)
    scanned = spark.read.parquet(folder)
    return with_random(scanned, thresholds(scanned)).select(
        "doc_id", "assign", "access", "hex", ends("random"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns stay as they are.

    The texts are scanned a second time with the thresholds known: that costs
    less than shuffling them to their spans.
    """
    found = with_random(scan(docs), thresholds(scan(docs)))
    ends = "transform({0}, s -> struct(s.start, s.end))"
    marked = found.withColumn("secrets", F.expr(
        "array_sort(concat(" + ", ".join(ends.format(k) for k in ("assign", "access", "hex", "random")) + "))"))
    # Text kept so far and the end of the last span; overlapping spans share one mask.
    clean = F.expr(f"""aggregate(secrets, struct('' AS kept, 0 AS at), (done, s) -> struct(
        if(s.start >= done.at, concat(done.kept, substring(document.text, done.at + 1, s.start - done.at), '{mask}'),
           done.kept) AS kept, greatest(done.at, s.end) AS at),
        done -> concat(done.kept, substring(document.text, done.at + 1)))""")
    text = F.when(F.size("secrets") > 0, clean).otherwise(F.col("document.text"))
    return marked.select(*[text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of all documents: counts, a digest of the spans of known forms, and all spans."""
    kinds = ("assign", "access", "hex", "random")

    def listed(names) -> Column:
        rows = ", ".join(f"transform({k}, s -> struct(s.start AS start, {i} AS kind, s.end AS end, '{k}' AS name))"
                         for i, k in enumerate(names))
        return F.expr(f"array_join(transform(array_sort(concat({rows})),"
                      " s -> concat(s.name, ':', s.start, ':', s.end)), ',')")

    found = find_secrets(spark, spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds[:3]],
                        F.sha2(listed(kinds[:3]).cast("binary"), 256).alias("base_sha256"),
                        listed(kinds).alias("spans"))

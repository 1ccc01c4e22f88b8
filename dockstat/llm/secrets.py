"""Secrets in texts: known forms, and strings that look drawn at random.

Known forms are assignments to names such as ``password``, access key ids
and long hexadecimal runs.  Beyond them, long strings without spaces are
tested for randomness over the alphabet of their encoding: a chi-squared
test of uniform characters, a runs test and a test of serial correlation.
A string that passes all three is reported if both its characters and their
runs of one kind (small letters, capitals, digits, marks) are far likelier in
a random draw from its encoding than in names, words and numbers; the false
discoveries of that comparison are controlled among strings of similar length,
over the whole table.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from math import log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]  # spans that start together are in this order

CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
# The first encoding whose characters include all of a string's is its encoding.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = ["0123456789", "0123456789abcdef", "0123456789ABCDEF", LETTERS + "234567",
             "0123456789" + LETTERS + LETTERS.lower(), "0123456789" + LETTERS + LETTERS.lower() + "+/-_"]
PASS = 3.29         # a test fails beyond so many standard deviations (1 in 1000)
FALSE_SHARE = 0.01  # of what is reported as random, the share that may be wording

# Wording: how often a letter is one of these, shared by several languages.
FREQUENCIES = {"eainrtso": 0.63, "ldumckhp": 0.25, "gbvfywzjxq": 0.12}
# How often a kind of character (small, capital, digit, mark) follows another,
# in wording with small letters and capitals, and in wording with one of them.
MIXED = {"a": {"a": 0.8, "A": 0.1, "0": 0.05, "-": 0.05}, "A": {"a": 0.6, "A": 0.3, "0": 0.05, "-": 0.05},
         "0": {"a": 0.1, "A": 0.1, "0": 0.7, "-": 0.1}, "-": {"a": 0.6, "A": 0.15, "0": 0.2, "-": 0.05}}
SINGLE = {"a": {"a": 0.88, "0": 0.06, "-": 0.06}, "0": {"a": 0.15, "0": 0.75, "-": 0.1},
          "-": {"a": 0.75, "0": 0.2, "-": 0.05}}

SPANS = "array<struct<start:int,kind:int,end:int>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of start, end (exclusive,
    in code points) and value."""
    # The pieces between the matches give the positions.
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()),
                       F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), m["end"]))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start and kind."""
    assign = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 6)
    access = F.filter(matches(text, ACCESS), lambda m: m["end"] - m["start"] >= 20)
    return F.array_sort(F.concat(_spans(assign, "assign"), _spans(access, "access"),
                                 _spans(matches(text, HEX), "hex")))


def _times(value: Column, part: Column | str) -> Column:
    """How often a part that can't overlap itself occurs."""
    part = F.lit(part) if isinstance(part, str) else part
    return (F.length(value) - F.length(F.replace(value, part, F.lit("")))) / F.length(part)


def _with(found: Column, **fields) -> Column:
    """``found`` with more fields in each struct, computed once each."""
    return F.transform(found, lambda m: F.struct(m["m"].alias("m"), *[f(m).alias(name) for name, f in fields.items()]))


def _runs(kinds: Column, follows: dict[str, dict[str, float]]) -> Column:
    """The power of ten of the likelihood of a string's kinds of characters;
    the first one counts as following one of its own kind."""
    parts = [_times(kinds, a) * log10(after[a]) for a, after in follows.items()]
    parts += [_times(kinds, a + b) * log10(p / after[a]) for a, after in follows.items() for b, p in after.items() if a != b]
    return sum(parts, F.lit(0.0))


def random_looking(text: Column) -> Column:
    """Long strings without spaces, with the results of their tests: band
    (of lengths), passed, and strength (tenths of a power of ten; wording is
    at least that unlikely to look as random)."""
    def alphabet(value: Column) -> Column:
        own = F.lit(ENCODINGS[-1])
        for letters in reversed(ENCODINGS[:-1]):
            own = F.when(F.translate(value, letters, "") == "", letters).otherwise(own)
        return own

    def characters(value: Column) -> Column:
        return F.filter(F.split(value, ""), lambda c: c != "")

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)

    def codes(m: Column) -> Column:
        """Places in the alphabet, from its middle."""
        return F.transform(characters(m["value"]), lambda c: F.position(c, m["alphabet"]) - (m["k"] + 1) / 2)

    # Each step is an array of structs; the next one builds on its fields.
    found = F.transform(matches(text, CANDIDATE), lambda m: F.struct(
        F.struct(m["start"], m["end"]).alias("m"), m["value"].alias("value"), alphabet(m["value"]).alias("alphabet"),
        F.length(m["value"]).cast("double").alias("n"), F.length(alphabet(m["value"])).cast("double").alias("k")))
    found = _with(
        found, n=lambda m: m["n"], k=lambda m: m["k"], codes=codes,
        squares=lambda m: total(F.transform(characters(m["alphabet"]), lambda c: F.pow(_times(m["value"], c), F.lit(2.0)))),
        mixed=lambda m: (F.lower(m["value"]) != m["value"]) & (F.upper(m["value"]) != m["value"]),
        kinds=lambda m: F.translate(m["value"], LETTERS + LETTERS.lower() + "0123456789+/-_", "A" * 26 + "a" * 26 + "0" * 10 + "-" * 4),
        ranks=lambda m: F.translate(F.lower(m["value"]), "".join(FREQUENCIES),
                                    "".join(rank * len(x) for rank, x in zip(LETTERS, FREQUENCIES))))
    found = _with(
        found, n=lambda m: m["n"], k=lambda m: m["k"], squares=lambda m: m["squares"],
        # Characters of the alphabet's lower and upper half, as - and +.
        halves=lambda m: F.array_join(F.transform(m["codes"], lambda x: F.when(x < 0, "-").otherwise("+")), ""),
        products=lambda m: total(F.zip_with(m["codes"], F.slice(m["codes"], F.lit(2), F.size(m["codes"])),
                                            lambda a, b: F.coalesce(a * b, F.lit(0.0)))),
        # The power of ten of the likelihood as wording: runs of a kind, then the characters of each kind.
        wording=lambda m: F.when(m["mixed"], _runs(m["kinds"], MIXED)).otherwise(_runs(F.lower(m["kinds"]), SINGLE))
        + sum((_times(m["ranks"], rank) * log10(share / len(x)) for rank, (x, share) in zip(LETTERS, FREQUENCIES.items())), F.lit(0.0))
        - _times(m["kinds"], "0") - _times(m["kinds"], "-") * log10(4))
    found = _with(
        found, n=lambda m: m["n"], low=lambda m: _times(m["halves"], "-"),
        runs=lambda m: 1 + _times(m["halves"], "-+") + _times(m["halves"], "+-"),
        # The chi-squared value's cube root is close to normal.
        uniform=lambda m: (F.cbrt((m["k"] / m["n"] * m["squares"] - m["n"]) / (m["k"] - 1)) - 1) * F.sqrt(4.5 * (m["k"] - 1)),
        serial=lambda m: m["products"] / (F.sqrt(m["n"] - 1) * (m["k"] * m["k"] - 1) / 12),
        # Wording is at most 1 in t times t times likelier as a random draw from one of the encodings.
        strength=lambda m: -m["n"] * F.log10(m["k"]) - log10(len(ENCODINGS)) - m["wording"])
    found = _with(
        found, n=lambda m: m["n"], uniform=lambda m: m["uniform"], serial=lambda m: m["serial"], strength=lambda m: m["strength"],
        runs=lambda m: m["runs"], expected=lambda m: 2 * m["low"] * (m["n"] - m["low"]) / m["n"] + 1)

    def result(m: Column) -> Column:
        spread = F.sqrt(F.greatest((m["expected"] - 1) * (m["expected"] - 2) / (m["n"] - 1), F.lit(1e-9)))
        passed = ((m["uniform"] < PASS) & (F.abs(m["runs"] - m["expected"]) < PASS * spread) & (F.abs(m["serial"]) < PASS))
        return F.struct(m["m"]["start"].alias("start"), m["m"]["end"].alias("end"), F.floor(F.log2(m["n"])).cast("int").alias("band"),
                        passed.alias("passed"), F.floor(F.greatest(m["strength"], F.lit(0.0)) * 10).cast("int").alias("strength"))

    return F.transform(found, result)


def needed_strength(docs: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Per band of lengths, the least strength to report, so that by the
    Benjamini-Hochberg rule at most ``false_share`` of it is wording.

    Only the number of strings by band and strength reaches the driver: a
    few hundred rows, however large the table is.
    """
    counts = (docs.select(F.explode(random_looking(F.coalesce("text", F.lit("")))).alias("m"))
              .groupBy("m.band", F.least("m.strength", F.lit(300)).alias("strength"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("m.passed").alias("passed")).collect())
    needed = {}
    for band in {row.band for row in counts}:
        own = sorted((r for r in counts if r.band == band), key=lambda r: -r.strength)
        tested, above = sum(r.n for r in own), 0
        for row in own:
            above += row.passed
            if above and tested * 10 ** (-row.strength / 10) <= false_share * above:
                needed[band] = row.strength
    return needed


def with_secret_spans(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` with a column ``secret_spans``: structs of start, kind (a
    position in KINDS) and end, ordered by start and kind.

    Positions count code points from 0; ends are exclusive.  Known forms of
    different kinds may overlap; random strings are added where no known form
    is.  A null text has no spans.  Rows and other columns stay as they are,
    but for an earlier column of that name.
    """
    text = F.coalesce("text", F.lit(""))
    needed = needed_strength(docs, false_share)
    rows = docs.withColumn("secret_spans", known_secrets(text))
    if not needed:
        return rows
    least = F.create_map(*[F.lit(x) for pair in needed.items() for x in pair])
    added = F.filter(random_looking(text), lambda m: m["passed"] & (m["strength"] >= least[m["band"]])
                     & ~F.exists("secret_spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return rows.withColumn("secret_spans", F.array_sort(F.concat("secret_spans", _spans(added, "random"))))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each stretch of overlapping spans replaced by ``mark``."""
    def add(done: Column, s: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(spans, start, add, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)

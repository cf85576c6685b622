"""Find credentials in texts with column expressions alone.

Three patterns catch secrets of a known form.  Besides, every long run of
encoded characters is judged by how random it is.  Its encoding (hexadecimal,
base32 or base64) fixes the alphabet, and three tests compare the characters
with random ones: chi-squared for equal frequencies, the number of runs above
and below the middle of the alphabet, and the correlation of neighbours.

A run that passes could still be an ordinary one, made of words and numbers.
How likely ordinary text spells such a run, over how likely random characters of
its encoding do, bounds its p-value: ordinary text makes a ratio below x with a
chance of at most x.  So an even mix of letters and digits gives away a key in
hexadecimal, and a plain number or a word in capitals is not taken for one.  In
each encoding the p-values are cut so that an expected share of at most
``FALSE_SHARE`` of the reported runs are ordinary.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import store

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"  # a run of hexadecimal digits matches as a whole, so a shorter one never hides a longer one
ENCODED = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Matches that are put together at a time.
GROUP = 128
FALSE_SHARE = 0.01
#: Each randomness test rejects a truly random run with a chance of about one in a thousand.
MOST_SIGMAS = 3.3
#: Frequencies of the letters A to Z in ordinary words, in thousandths, over Latin-script languages.
LETTERS = (80, 15, 30, 42, 135, 17, 20, 45, 72, 3, 10, 42, 27, 75, 68, 22, 4, 65, 66, 76, 36, 13, 16, 2, 12, 6)
#: How often an ordinary character is followed by one of another sort: capitals, small letters, digits and signs.
SWITCHES = 0.2
_SORTS = "[A-Z]+|[a-z]+|[0-9]+|[+/_-]+"
_DIGITS = "0123456789abcdef"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _groups(values: Column) -> Column:
    """Cut an array, which must be cheap to name, into arrays of ``GROUP`` values; an empty one gives one empty array.

    Adding to an array or a text copies it.  Adding within groups keeps the work on many values in bounds.
    """
    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / GROUP).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * GROUP + 1, F.lit(GROUP)))


def _before(values: Column, first: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each value the result of adding up all values before it."""
    start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(values, start, lambda a, v: F.struct(add(a["at"], v).alias("at"), F.concat(a["all"], F.array(a["at"])).alias("all")),
                       lambda a: a["all"])


def _matches(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Spans ``(start, kind, end, held)`` of all matches, in code points; ``held`` is the text of ``group``.

    The text between the matches gives their places, as Spark has no function for the places themselves.
    """
    whole, held = (F.regexp_extract_all(text, F.lit(pattern), F.lit(k)) for k in (0, group))
    sizes = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), held.alias("held"))
    nothing = F.array().cast("array<struct<start: int, kind: int, end: int, held: string>>")
    size = lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["whole"]), F.lit(0))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["held"].alias("held"))
        return F.struct(end.alias("at"), F.when(x["whole"].isNull(), a["found"]).otherwise(F.concat(a["found"], F.array(span))).alias("found"))

    def places(groups: Column) -> Column:
        lengths = F.transform(groups, lambda group: F.aggregate(group, F.lit(0), lambda a, x: a + size(x)))
        return F.flatten(F.zip_with(groups, _before(lengths, F.lit(0), lambda a, n: a + n), lambda group, at: F.aggregate(
            group, F.struct(at.alias("at"), nothing.alias("found")), step, lambda a: a["found"])))

    return F.when(text.rlike(pattern), _let(sizes, lambda x: _let(_groups(x), places))).otherwise(nothing)


def _randomness(word: Column) -> Column:
    """``(encoding, random, log_p)`` of an encoded run: whether it passes the three tests, and its p-value as an ordinary run."""
    kind = F.when(word.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 0).when(word.rlike("^[A-Z2-7]+$"), 1).otherwise(2)
    alphabet = F.element_at(F.array(F.lit(_DIGITS), F.lit(_BASE32), F.lit(_BASE64)), kind + 1)
    spelt = F.when(kind == 0, F.lower(word)).otherwise(F.translate(word, "-_", "+/"))
    facts = F.struct(F.length(word).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"),
                     F.transform(F.split(alphabet, "(?!^)"), lambda c: F.length(spelt) - F.length(F.replace(spelt, c))).alias("counts"),
                     F.transform(F.split(spelt, "(?!^)"), lambda c: (F.position(c, alphabet) - 1).cast("double")).alias("places"),
                     kind.alias("encoding"), _log_ordinary(word).alias("ordinary"))
    return _let(facts, _tests)


def _tests(x: Column) -> Column:
    n, k, places = x["n"], x["k"], x["places"]
    total = lambda values, f: F.aggregate(values, F.lit(0.0), lambda a, v: a + f(v))
    chi = k / n * total(x["counts"], lambda c: c * c) - n
    even = (chi - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    middle = (k - 1) / 2
    pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1),
                       lambda a, b: F.struct((a - middle).alias("a"), (b - middle).alias("b")))
    runs = (total(pairs, lambda p: F.when(p["a"] * p["b"] < 0, 1.0).otherwise(0.0)) - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    serial = total(pairs, lambda p: p["a"] * p["b"]) / (F.sqrt(n - 1) * (k * k - 1) / 12)
    passes = F.greatest(even, F.abs(runs), F.abs(serial)) < MOST_SIGMAS
    return F.struct(x["encoding"].alias("encoding"), passes.alias("random"), F.least(x["ordinary"] + n * F.log(k), F.lit(0.0)).alias("log_p"))


def _log_ordinary(word: Column) -> Column:
    """Natural logarithm of the chance that ordinary text spells ``word``, given its length."""
    logs = F.array(*(F.lit(math.log(share)) for share in [*(n / 1000 for n in LETTERS)] * 2 + [1 / 10] * 10 + [1 / 2] * 2))
    spelt = F.split(F.translate(word, "-_", "+/"), "(?!^)")
    within = F.aggregate(spelt, F.lit(0.0), lambda a, c: a + F.element_at(logs, F.position(c, F.lit(_BASE64))))
    parts = F.regexp_count(word, F.lit(_SORTS))
    return within - math.log(4) + (parts - 1) * math.log(SWITCHES / 3) + (F.length(word) - parts) * math.log(1 - SWITCHES)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """Return for each row its id and ``spans``: ``(start, kind, end)`` in code points, end exclusive, by start.

    ``kind`` is a place in ``KINDS``.  Kinds are matched on their own and may
    overlap, but a random run is reported only where no other kind matches.  A
    null text counts as empty.  Repeated rows give repeated results.  Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGN, "assign", 2), lambda s: F.length(s["held"]) >= 6)
    access = F.filter(_matches(text, ACCESS, "access"), lambda s: F.length(s["held"]) >= 20)
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    known = F.transform(F.concat(assigned, access, _matches(text, HEX, "hex")), place)
    found = docs.select(F.col(id_col).alias("key"), F.array_sort(known).alias("known"), _matches(text, ENCODED, "random").alias("runs"))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    bounds = F.transform(_groups(F.col("known")), lambda group: F.struct(
        F.array_min(group["start"]).alias("start"), F.array_max(group["end"]).alias("end"), group.alias("spans")))
    apart = _let(bounds, lambda groups: F.filter("runs", lambda s: ~F.exists(groups, lambda g: meets(g, s) & F.exists(
        g["spans"], lambda b: meets(b, s)))))
    judged = F.transform(apart, lambda s: F.struct(place(s).alias("span"), _randomness(s["held"]).alias("is")))
    found = store(found.select("key", "known", judged.alias("runs")), "secrets")

    # The p-values are counted in steps of a tenth of their logarithm, so the cut needs no sorting of all runs.
    # Runs below e^-700 share the lowest step, which bounds the number of steps.
    steps = found.select(F.explode("runs.is").alias("is")).groupBy(
        F.col("is.encoding").alias("encoding"), F.greatest(F.floor(F.col("is.log_p") * 10), F.lit(-7000)).alias("step")).agg(
        F.count("is").alias("runs"), F.count_if("is.random").alias("random"))
    counts = sorted((r.step, r.encoding, r.runs, r.random) for r in steps.collect())
    # An ordinary run may happen to fit any encoding, so all runs count as tried for each.
    total, below, cuts = sum(r[2] for r in counts), [0] * 3, [-math.inf] * 3
    for step, encoding, _, random in counts:
        below[encoding] += random
        if below[encoding] and total * math.exp((step + 1) / 10) <= false_share * below[encoding]:
            cuts[encoding] = (step + 1) / 10
    cut = lambda r: F.element_at(F.array(*map(F.lit, cuts)), r["is"]["encoding"] + 1)
    added = F.transform(F.filter("runs", lambda r: r["is"]["random"] & (r["is"]["log_p"] < cut(r))), lambda r: r["span"])
    return found.select(F.col("key").alias(id_col), F.array_sort(F.concat("known", added)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """Replace the sorted ``spans`` of ``text``, overlapping ones together, by ``mark``."""
    def parts(group: Column, begin: Column, own: Column) -> Column:
        """What remains of the text ``own``, which starts at ``begin`` and ends with the last span of ``group``."""
        start = F.struct(F.array().cast("array<string>").alias("out"), begin.alias("at"))

        def step(a: Column, s: Column) -> Column:
            before = F.array(F.substring(own, a["at"] - begin + 1, s["start"] - a["at"]), F.lit(mark))
            out = F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(a["out"], before))
            return F.struct(out.alias("out"), F.greatest(a["at"], s["end"]).alias("at"))

        return F.aggregate(group, start, step, lambda a: F.array_join(a["out"], ""))

    def joined(groups: Column) -> Column:
        ends = F.transform(groups, lambda group: F.array_max(group["end"]))
        return F.array_join(F.zip_with(groups, _before(ends, F.lit(0), F.greatest), lambda group, begin: _let(
            F.substring(text, begin + 1, F.array_max(group["end"]) - begin), lambda own: parts(group, begin, own))), "")

    rest = F.substring(text, F.array_max(spans["end"]) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(_let(_groups(spans), joined), rest)).otherwise(text)


def spell(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])))

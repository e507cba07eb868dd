"""Finding credentials in texts: fixed patterns, and strings that look random."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import bind, written

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
# Long unbroken strings that a key or an identifier may be.
LONG_WORD = "[A-Za-z0-9_+/=-]{16,}"
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_+/=-"
# Words that names in source code and configuration are often made of.
NAME_WORDS = """
access account action active address admin agent alert amount api app archive array async attribute author backup
balance base batch block body border branch browser buffer build button cache call catalog change channel char check
class clean client close cloud code collection color column command comment commit common compute config connection
console container content context control convert cookie copy count country create current custom dashboard data
database date debug default delete deploy depth description device dialog directory disk display document domain
download driver edit element email empty enable encoding engine entity entry error event example exception execute
export expression external factory feature field file filter find first flag folder format frame function gateway get
global graph group handler hash header height history host image import index info init input insert install instance
integer internal invoice item job join key label language last layer layout length level library limit line link list
load local location log main manager map master match max memory menu merge message method metric min mode model
module monitor month name network next node notification null number object offset open operator option order org
output owner package page parallel parameter parse partition password path pattern payment pending platform player
plugin point policy pool position post prefix preview price private process product profile project property
provider proxy public query queue quick random range rate read record region register release remote remove render
report repository request reset resource response result retry role root route rule run scale schedule schema scope
script search second security select sequence server service session set shared signal size sort source spark speed
sql stack stage start state static status step storage store stream string style submit summary support switch
symbol sync system table target task template test text thread time timeout title token tool topic total track
transaction transfer tree trigger type unique unit update upload url user utility valid value vector verify version
video view warning web week widget width window worker wrapper write year zone
""".split()
KINDS = ("assign", "access", "hex", "random")
SPAN = "array<struct<start:int,kind:int,end:int,word:string>>"


def matches(text: Column, pattern: str, kind: int, value: int = 0, min_value: int = 0) -> Column:
    """Leftmost, non-overlapping matches as spans in code points.

    What lies between the matches and the matches themselves, taken in turn,
    make up the text, so their lengths give the positions. Matches whose
    group ``value`` is shorter than ``min_value`` are dropped afterwards.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value))

    def place(hits: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            begin = state.at + pair.gap
            end = begin + F.length(pair.hit)
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                            pair.value.alias("word"))
            keep = F.length(pair.value) >= min_value
            return F.struct(end.alias("at"), F.when(
                keep, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

        pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value")),
                         lambda p: p.hit.isNotNull())
        return F.aggregate(pairs, start, step, lambda state: state.spans)

    return F.when(F.size(found) > 0, bind(found, place)).otherwise(F.array().cast(SPAN))


def _known(text: Column) -> Column:
    """Spans that the fixed patterns find."""
    return F.concat(matches(text, ASSIGNMENT, 0, value=2, min_value=12),
                    matches(text, ACCESS, 1), matches(text, HEX, 2))


def _scan(documents: DataFrame) -> DataFrame:
    """Known spans, and long words outside them, of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select(F.struct("*").alias("row"), _known(text).alias("known"),
                             matches(text, LONG_WORD, 3).alias("long"))
    free = F.filter("long", lambda w: ~F.exists("known", lambda k: (k.start < w.end) & (w.start < k.end)))
    return found.select("row", "known", free.alias("free"))


def _codes(word: Column) -> Column:
    """Each pair of neighbouring characters as one number below 128 * 128."""
    def pairs(chars: Column) -> Column:
        return F.transform(F.slice(chars, 2, F.size(chars)), lambda c, i: F.ascii(F.get(chars, i)) * 128 + F.ascii(c))
    return bind(F.split(word, ""), pairs)


def labelled_strings(documents: DataFrame) -> DataFrame:
    """Training strings from a corpus: the values that fixed patterns find are
    labelled random, words too short for a key ordinary. Each string counts once.

    Long words that no pattern knows have no label: they are what the models
    are to judge, and would teach the ordinary model the keys among them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    short = F.filter(F.split(text, "[^A-Za-z0-9_+/=-]+"), lambda w: F.length(w).between(2, 15))

    def labelled(strings: Column, random: bool) -> Column:
        return F.transform(strings, lambda w: F.struct(w.alias("word"), F.lit(random).alias("random")))

    known = F.transform(_known(text), lambda s: s.word)
    return (documents.select(F.inline(F.concat(labelled(known, True), labelled(short, False))))
            .groupBy("word").agg(F.max("random").alias("random")))


def ordinary_names() -> list[str]:
    """Made-up identifiers, constants, paths, dates and numbers, put together
    by rule: samples of long words that are not keys."""
    names = []
    for i, first in enumerate(NAME_WORDS):
        words = [first, *[NAME_WORDS[(i * step + step) % len(NAME_WORDS)] for step in (7, 31)]]
        titled = "".join(w.capitalize() for w in words)
        names += ["_".join(words), "-".join(words), "/".join(words), "_".join(words).upper(), titled, first + titled, f"{first}_{i % 100}"]
    for i in range(1000):
        number = i * 7_368_787 % 10**10
        names += [f"{1990 + i % 50}-{i % 12 + 1:02}-{i % 28 + 1:02}", f"{number:010}", f"+{number % 97}-{number // 97 % 1000}-{number // 1000}"]
    return names


def fit_character_models(labelled: DataFrame, prior: int = 4) -> Column:
    """Train a first-order Markov model of characters for either label.

    ``labelled`` has ``word`` and ``random`` (boolean). Returns the log
    ratio of the two models' transition probabilities (random over ordinary)
    as an array constant indexed by character pair. Only the pair counts, at
    most 2 * 128 * 128 numbers, reach the driver.

    After a character that was rarely seen, a model falls back to how often
    each character occurs at all, and from there to evenly drawn key
    characters (``prior`` of each), so that few strings decide little.
    Labelled keys may all be of one kind, such as hexadecimal digits; the
    random model is therefore half the learned one and half the even one. A
    doubled character never speaks for a key, since rulers and padding consist
    of them. Without any labelled string no ratio is above 0.

    Texts hold mostly prose, which says little about names such as constants
    and paths. The ordinary model is half one of the labelled words and half
    one of ``ordinary_names``.
    """
    pairs = (labelled.where("word is not null and random is not null")
             .select("random", F.explode(_codes(F.col("word"))).alias("pair"))
             .where(F.col("pair").between(0, 128 * 128 - 1)).groupBy("random", "pair").count().collect())
    counts = {label: [0] * (128 * 128) for label in (True, False, None)}
    for row in pairs:
        counts[row["random"]][row["pair"]] = row["count"]
    for name in ordinary_names() if pairs else []:
        for before, after in zip(name.encode(), name[1:].encode()):
            counts[None][before * 128 + after] += 1
    even = 1 / len(KEY_CHARACTERS)

    def transition(label: bool | None) -> list[float]:
        table = counts[label]
        totals = [sum(table[before * 128:before * 128 + 128]) for before in range(128)]
        share = [(sum(table[after::128]) + prior) / (sum(totals) + prior / even) for after in range(128)]
        return [(table[before * 128 + after] + prior / even * share[after]) / (totals[before] + prior / even)
                for before in range(128) for after in range(128)]

    ratio = [math.log((a + even) / (b + c)) for a, b, c in zip(transition(True), transition(False), transition(None))]
    for code in range(128):
        ratio[code * 129] = min(ratio[code * 129], 0.0)
    return F.split(F.lit(",".join(f"{x:.4f}" for x in ratio)), ",").cast("array<double>")


def find_secrets(documents: DataFrame, ratios: Column, min_ratio: float = 0.1) -> DataFrame:
    """Add ``spans`` to the rows (as one ``row`` struct): known credentials,
    and long words that the random-string model explains better than the
    ordinary one by ``min_ratio`` nats per character or more."""
    def ratio(word: Column) -> Column:
        return bind(_codes(word), lambda pairs: F.aggregate(
            pairs, F.lit(0.0), lambda total, p: total + F.get(ratios, p)) / F.size(pairs))

    odd = F.filter("free", lambda w: ratio(w.word) >= min_ratio)
    return _scan(documents).select("row", F.sort_array(F.concat("known", odd)).alias("spans"))


def secret_report(documents: DataFrame) -> DataFrame:
    """Where each document holds credentials, by patterns and by character models.

    The models are trained on strings of the same documents. Returns
    ``doc_id``, the counts ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_random``, ``base_sha256`` (digest of the pattern spans) and ``spans``
    (``kind:start:end`` joined by commas, in code points, end exclusive, in
    order of start). A NULL or empty text has no spans; other columns are
    ignored; repeated rows are each reported.
    """
    ratios = fit_character_models(labelled_strings(documents))
    found = find_secrets(documents.select("doc_id", "text"), ratios)
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "row.doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(listed(F.filter("spans", lambda s: s.kind < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def redact_secrets(documents: DataFrame, ratios: Column, mask: str = "[SECRET]") -> DataFrame:
    """Replace every credential in ``text`` by ``mask``; all rows and columns stay.

    Texts without a credential, NULL included, are unchanged.
    """
    def cut(text: Column, spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

        def step(state: Column, s: Column) -> Column:
            gap = F.substring(text, state.at + 1, F.greatest(s.start - state.at, F.lit(0)))
            mark = F.when(s.start >= state.at, F.lit(mask)).otherwise("")
            return F.struct(F.greatest(state.at, s.end).alias("at"),
                            F.concat(state.parts, F.array(gap, mark)).alias("parts"))

        return F.aggregate(spans, start, step, lambda state: F.concat(
            F.array_join(state.parts, ""), F.substring(text, state.at + 1, F.length(text))))

    found = find_secrets(documents, ratios)
    text = F.when(F.size("spans") > 0, cut(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                          for c in documents.columns])

"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Patterns find the identifiers that have their usual form. These are also the
seeds of a bootstrapping search for identifiers written otherwise: the words
before a seed are a context, contexts that mostly introduce known identifiers
become trusted, and the word or short phrase in a trusted context is an identifier
too, wherever else it occurs. Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored

# Possessive repetition and the look-behinds keep matching linear on long runs;
# \G lets a match begin right after the previous one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for a pattern to match at all; spares most texts the full search.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
# White space between the units of a text. A unit is a word, or a short phrase held
# together by bracketed words or by digits: "name (at) host (dot) org", "555 38 24".
_JOINT = r"[(\[{]\w{1,8}[)\]}]"
SEPARATOR = rf"(?=\s)(?<!\s)(?<!{_JOINT})(?:(?<![0-9])\s++|(?<=[0-9])\s++(?![0-9]))(?!{_JOINT}(?:\s|$))"
SIGNS = ".,;:!?'\"<>"  # not part of an identifier at its ends
# Six digits or a sign that ordinary words lack make a value an identifier wherever it stands.
DISTINCTIVE = r"(?:[^0-9]*+[0-9]){6}|[@_()\[\]{}]"
FOUND_BY_CONTEXT = "identifier"
NEARBY = 200  # characters before a seed that are looked at first for its context
MATCHES = "array<struct<value: string, start: int>>"
SPAN = "struct<kind: string, start: int, end: int>"


def _matches(text: Column, pattern: str) -> Column:
    """Each match's text, and its start (code points).

    The text split at the matches gives what lies between them; lengths add up to
    the positions."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        item = F.struct(part["match"].alias("value"), start.alias("start"))
        return F.when(part["match"].isNull(), state).otherwise(
            F.struct((start + F.length(part["match"])).alias("at"), F.concat(state["found"], F.array(item)).alias("found")))

    return F.aggregate(parts, begin, add, lambda state: state["found"])


def _luhn(digits: Column) -> Column:
    """Whether a digit string has a valid check digit."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans_of(kind: str, text: Column) -> Column:
    """The valid matches of one kind as spans that sort by start, then kind."""
    order = list(PATTERNS).index(kind)
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), (m["start"] + F.length(m["value"])).alias("end")))
    none = F.array().cast("array<struct<start: int, order: int, kind: string, end: int>>")
    return F.when(text.rlike(NEEDED[kind]), spans).otherwise(none)


def identifier_spans(text: Column) -> Column:
    """The identifiers of usual form in a text, by start and then kind in the order
    of ``PATTERNS``: kind, start and end (code points, end exclusive)."""
    found = [_spans_of(kind, F.coalesce(text, F.lit(""))) for kind in PATTERNS]
    return F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def _context(first: Column, second: Column) -> Column:
    """The key of the two units before a value; NULL where there are fewer."""
    return F.when((first != "") & (second != ""), F.xxhash64(F.lower(first), F.lower(second)))


def _text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _scanned(docs: DataFrame, text_col: str, keys: list[Column]) -> DataFrame:
    """``keys``, the ``spans`` of usual form, and the ``context`` and ``value`` of each as ``seeds``."""
    # The span's first character shows whether the white space before it separates.
    since = lambda s, start: F.split(F.substring(F.col("_text"), start + 1, s["start"] + 1 - start), SEPARATOR)
    start = lambda s: F.greatest(s["start"] - NEARBY, F.lit(0))
    # The first unit found nearby may lack its beginning; with three more behind it, it isn't needed.
    before = lambda s: F.when((start(s) == 0) | (F.size(since(s, start(s))) > 3), since(s, start(s))).otherwise(since(s, F.lit(0)))
    units = lambda s: F.slice(F.concat(F.array(F.lit(""), F.lit("")), before(s)), -3, 2)
    value = lambda s: F.xxhash64(F.substring(F.col("_text"), s["start"] + 1, s["end"] - s["start"]))
    seed = lambda s: F.struct(_context(units(s)[0], units(s)[1]).alias("context"), value(s).alias("value"))
    rows = docs.select(F.struct(*keys).alias("_keys"), F.col(text_col).alias("_text"), identifier_spans(F.col(text_col)).alias("spans"))
    return rows.select("_keys.*", "spans", F.transform("spans", seed).alias("seeds"))


def _units(docs: DataFrame, text_col: str) -> DataFrame:
    """Every unit of every text: ``text_key``, its number ``at``, ``context``, ``unit`` and ``value``."""
    padded = docs.where(F.col(text_col).isNotNull()).select(
        _text_key(text_col).alias("text_key"), F.concat(F.array(F.lit(""), F.lit("")), F.split(text_col, SEPARATOR)).alias("u"))
    following = lambda n: F.slice("u", n + 1, F.size("u") - n)
    rows = padded.select("text_key", F.posexplode(F.arrays_zip(F.col("u").alias("a"), following(1).alias("b"), following(2).alias("c"))).alias("at", "w"))
    return rows.where("w.c <> ''").select(
        "text_key", "at", _context(F.col("w.a"), F.col("w.b")).alias("context"), F.col("w.c").alias("unit"), F.xxhash64(F.btrim("w.c", F.lit(SIGNS))).alias("value"))


def _candidates(units: DataFrame, near: DataFrame) -> DataFrame:
    """The units that stand in one of the contexts and hold no identifier of usual form."""
    seen = units.join(near.select("context"), "context").where(F.size(identifier_spans(F.col("unit"))) == 0)
    return seen.select("text_key", "at", "context", "value", F.col("unit").rlike(DISTINCTIVE).alias("distinctive")).distinct()


def _mostly_known(near: DataFrame, seen: DataFrame, known: DataFrame, confidence: float) -> DataFrame:
    """The contexts whose known values are at least ``confidence`` of all that they hold."""
    others = seen.join(known.select("value").distinct(), "value", "left_anti").groupBy("context").agg(F.count_distinct("value").alias("others"))
    good = near.join(others, "context", "left").where(F.col("hits") >= confidence * (F.col("hits") + F.coalesce("others", F.lit(0))))
    return good.select("context", "hits")


def _added(docs: DataFrame, text_col: str, scanned: DataFrame, rounds: int, least_seeds: int, confidence: float) -> DataFrame | None:
    """Per ``text_key``: the spans that only context reveals (``more``), or None.

    Contexts and values form a graph. In each round a context is trusted by the
    share of its values that are known; a value becomes known when a trusted
    context holds it. An ordinary word is known elsewhere only if trusted contexts
    hold at least half of its uses."""
    units, spots = _units(docs, text_col), None
    known = stored(scanned.select(F.inline("seeds")).where("context is not null").distinct(), "seeds")
    # Searching the texts once more costs less than moving them for a join.
    seeded = docs.where(F.size(identifier_spans(F.col(text_col))) > 0)
    for _ in range(rounds):
        near = stored(known.groupBy("context").agg(F.count_distinct("value").alias("hits")).where(F.col("hits") >= least_seeds), "contexts")
        # More texts can only add unknown values. A context that holds too many of them in the
        # few texts with a seed is out, which spares reading every use of common word pairs.
        near = stored(_mostly_known(near, _candidates(_units(seeded, text_col), near), known, confidence), "contexts") if not near.isEmpty() else near
        if near.isEmpty():
            break
        seen = stored(_candidates(units, near), "candidates")
        good = _mostly_known(near, seen, known, confidence)
        fresh = stored(seen.join(stored(good.select("context"), "good"), "context"), "trusted")
        if fresh.isEmpty():
            break
        values = stored(fresh.groupBy("value").agg(F.count("*").alias("trusted"), F.max("distinctive").alias("distinctive")), "values")
        uses = stored(units.join(values.select("value"), "value").select("text_key", "at", "context", "value").distinct(), "uses")
        spread = uses.groupBy("value").agg(F.count("*").alias("n")).join(values, "value").where("distinctive or 2 * trusted >= n").select("value")
        new = fresh.select("text_key", "at", "context", "value").union(uses.join(spread, "value").select("text_key", "at", "context", "value"))
        spots = new if spots is None else spots.union(new)
        known = stored(known.union(new.where("context is not null").select("context", "value")).distinct(), "seeds")
    if spots is None:
        return None
    text = F.col(text_col)

    def span(at: Column) -> Column:
        rest = F.split(text, SEPARATOR, at + 1)[at]
        unit = F.split(rest, SEPARATOR, 2)[0]
        start = F.length(text) - F.length(rest) + F.length(unit) - F.length(F.ltrim(unit, F.lit(SIGNS)))
        return F.struct(F.lit(FOUND_BY_CONTEXT).alias("kind"), start.alias("start"), (start + F.length(F.btrim(unit, F.lit(SIGNS)))).alias("end"))

    places = stored(spots.groupBy("text_key").agg(F.array_sort(F.collect_set("at")).alias("places")), "places")
    texts = docs.select(_text_key(text_col).alias("text_key"), text).join(places, "text_key")
    return stored(texts.select("text_key", F.transform("places", span).alias("more")).dropDuplicates(["text_key"]), "by-context")


def _uncovered() -> Column:
    """The spans in ``more`` that no span in ``spans`` overlaps."""
    covered = lambda m: F.exists("spans", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))
    return F.filter(F.coalesce("more", F.array().cast(f"array<{SPAN}>")), lambda m: ~covered(m) & (m["end"] > m["start"]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2,
                       least_seeds: int = 5, confidence: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: its id, ``spans`` (identifiers of usual form) and
    ``more`` (identifiers that only their context reveals, kind ``identifier``).

    A context, the two words before an identifier, is trusted when it holds at
    least ``least_seeds`` different known identifiers and these are at least
    ``confidence`` of all it holds. NULL and empty texts have no spans; repeated
    rows are reported each; other columns are not read.
    """
    scanned = stored(_scanned(docs, text_col, [F.col(id_col).alias("id"), _text_key(text_col).alias("text_key")]), "scanned")
    more = _added(docs, text_col, scanned, rounds, least_seeds, confidence)
    scanned = scanned.withColumn("more", F.array().cast(f"array<{SPAN}>")) if more is None else scanned.join(more, "text_key", "left")
    return scanned.select(F.col("id").alias(id_col), "spans", _uncovered().alias("more"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping
    spans the first one names the kind."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        upto = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], upto).otherwise(state["out"]).alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, add, rest)).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text", rounds: int = 2, least_seeds: int = 5, confidence: float = 0.8) -> DataFrame:
    """``docs`` with every span that ``find_personal_data`` finds replaced by its kind,
    as in ``[EMAIL]``. Rows and columns stay; a NULL text stays NULL."""
    more = _added(docs, text_col, _scanned(docs, text_col, [F.lit(0).alias("id")]), rounds, least_seeds, confidence)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"), identifier_spans(F.col(text_col)).alias("spans"))
    if more is not None:
        rows = rows.join(more, F.xxhash64(F.coalesce("text", F.lit(""))) == more["text_key"], "left")
        by_start = F.transform(F.concat("spans", _uncovered()), lambda s: F.struct(s["start"], s["end"], s["kind"]))
        rows = rows.withColumn("spans", F.transform(F.array_sort(by_start), lambda s: F.struct(s["kind"], s["start"], s["end"])))
    masked = rows.select("row", _masked(F.col("text"), F.col("spans")).alias("masked"))
    return masked.select(*(F.col("masked").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))

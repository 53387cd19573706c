"""Personal data in text, and the words that give it away.

E-mail and IP addresses, card and phone numbers are found by their form.  Words that
keep turning up next to one such value can reveal it even when it is blanked out.
How much a word discloses is its pointwise mutual information with the value, as a
share of the value's own information: 1 means that whoever reads the word knows the
value.  Words above a threshold are found wherever they stand, also in texts without the value,
and removed with the values themselves.

All of it is built-in column functions.  Places in a text come from running sums in blocks and
text is read in short pieces, so a log full of addresses takes little more than its length in time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import discard, kept

#: Forms of personal data.  A run of matching characters is tried from its beginning only.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
CONTEXT_CHARACTERS = 60
#: Length of the pieces in which long texts are read.
PIECE_CHARACTERS = 1000
SPAN = "array<struct<start: int, kind: int, end: int, value: string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str):
    """Whether a span's value really is of its kind."""
    return lambda span: _is_valid(kind, span["value"])


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Leading zeros do not count; what is longer than three digits then is too large.
        return F.forall(F.split(value, r"\."), lambda x: F.coalesce(
            F.ltrim(x, F.lit("0")).try_cast("int"), F.when(F.ltrim(x, F.lit("0")) == "", 0).otherwise(256)) <= 255)
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often an inner function refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` the combination of 0 and all before it.

    Whole blocks are combined first, which takes n ** (4/3) steps instead of n ** 2.
    """
    def within(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        return _bound(totals, lambda totals: F.flatten(F.transform(blocks, lambda block, i: _bound(
            F.aggregate(F.slice(totals, F.lit(1), i), F.lit(0), combine),
            lambda carried: F.transform(block, lambda _, j: F.aggregate(F.slice(block, F.lit(1), j), carried, combine))))))

    def cut(values: Column) -> Column:
        length = F.greatest(F.ceil(F.cbrt(F.size(values))), F.lit(1)).cast("int")
        last = F.floor((F.size(values) - 1) / length).cast("int")
        return _bound(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                  lambda i: F.slice(values, i * length + 1, length)), within)
    return _bound(values, cut)


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARACTERS}}}"), F.lit(0))


def _part(pieces: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of the text cut into ``pieces``."""
    first = F.floor(start / PIECE_CHARACTERS).cast("int")
    count = F.floor(end / PIECE_CHARACTERS).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(pieces, first + 1, count), ""), start - first * PIECE_CHARACTERS + 1, end - start)


def _spans(text: Column, pattern: Column, kind: int) -> Column:
    """All matches with their places in code points: what lies between matches gives where they start."""
    none = F.array().cast(SPAN)

    def placed(found: Column, between: Column) -> Column:
        steps = F.zip_with(between, found, lambda b, f: F.length(b) + F.coalesce(F.length(f), F.lit(0)))

        def span(value: Column, i: Column, before: Column) -> Column:
            start = F.get(before, i) + F.length(F.get(between, i))
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(value)).alias("end"), value.alias("value"))
        return _bound(_running(steps, lambda n, x: n + x), lambda before: F.transform(found, lambda v, i: span(v, i, before)))

    return _bound(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(
        F.size(found) > 0, _bound(F.split(text, pattern, -1), lambda between: placed(found, between))).otherwise(none))


def _base_spans(text: Column) -> Column:
    sure = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    each = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(_spans(text, F.lit(pattern), i), _valid(kind))
        each.append(F.when(sure[kind], spans).otherwise(F.array().cast(SPAN)) if kind in sure else spans)
    return F.array_sort(F.concat(*each))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) >= 3)


def revealing_terms(found: DataFrame, documents: DataFrame, threshold: float, support: int) -> DataFrame:
    """The words in each of ``documents`` that disclose a value of ``found`` (pieces, size, base): doc_id, terms.

    A word counts if it stands beside the value in at least ``support`` different surroundings,
    so that copies of one text are no evidence.
    """
    pieces, size = F.col("pieces"), F.col("size")

    def beside(s: Column) -> Column:
        """What surrounds the value, without words cut off at the ends."""
        low, high = s["start"] - CONTEXT_CHARACTERS, s["end"] + CONTEXT_CHARACTERS
        before = _part(pieces, F.greatest(low, F.lit(0)), s["start"])
        after = _part(pieces, s["end"], F.least(high, size))
        return F.concat(F.when(low > 0, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before), F.lit(" "),
                        F.when(size > high, F.regexp_replace(after, r"\p{L}+$", "")).otherwise(after))

    each = found.select(F.explode(F.transform("base", lambda s: F.struct(s["value"].alias("value"), beside(s).alias("beside")))).alias("s"))
    near = kept(each.select("s.value", F.array_distinct(_words(F.col("s.beside"))).alias("terms"))
                .withColumn("surroundings", F.xxhash64(F.concat_ws(" ", "terms"))))
    values = near.groupBy("value").agg(F.count("*").alias("value_n"))
    pairs = near.select("value", "surroundings", F.explode("terms").alias("term"))
    together = kept(pairs.groupBy("value", "term").agg(F.count("*").alias("both"), F.countDistinct("surroundings").alias("kinds"))
                    .where(F.col("kinds") >= support))
    words = documents.select("doc_id", F.explode(_words(F.col("text"))).alias("term"))
    counts = words.groupBy("term").agg(F.count("*").alias("term_n"))
    counts = kept(counts.join(together.select("term").distinct(), "term"))
    total = documents.agg(F.sum(F.length("text"))).first()[0] or 1
    rarity = -F.log(F.least(F.lit(1.0), F.col("value_n") * 2 * CONTEXT_CHARACTERS / F.lit(float(total))))
    disclosed = 1 + F.log(F.least(F.lit(1.0), F.col("both") / F.col("term_n"))) / F.greatest(rarity, F.lit(1e-9))
    chosen = kept(together.join(counts, "term").join(values, "value").where(disclosed >= threshold).select("term").distinct())
    return words.join(chosen, "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms"))


def find_personal_data(documents: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``documents`` (doc_id, text) with personal data and revealing words found in every whole text, and removed.

    Returns ``doc_id``, ``base``, ``spans`` and ``sanitised``.  ``base`` has the spans of the four forms alone.
    Spans have start and end (exclusive) in code points, the kind's place in ``KINDS``, and the value.
    ``sanitised`` is the text with the kind in place of each span.  A null text counts as empty, equal texts
    have equal results, and no documents give no rows.  doc_id must be unique; other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Texts are written with their spans once, so that no later step has to join or shuffle them.
    scanned = kept(texts.withColumn("base", _base_spans(F.col("text"))))
    holders = kept(scanned.where(F.size("base") > 0)
                   .select("base", _pieces(F.col("text")).alias("pieces"), F.length("text").alias("size")))
    terms = kept(revealing_terms(holders, scanned, threshold, support))
    discard(holders)
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.array_sort("terms"), "|"), F.lit(r")(?!\p{L})"))
    more = F.when(F.col("terms").isNotNull(), _spans(F.col("text"), pattern, len(PATTERNS))).otherwise(F.array().cast(SPAN))
    found = scanned.join(terms, "doc_id", "left").select("doc_id", "text", "base", F.array_sort(F.concat("base", more)).alias("spans"))
    return found.select("doc_id", "base", "spans", sanitised(F.col("text"), F.col("spans")).alias("sanitised"))


def counted(spans: str, kind: str) -> Column:
    place = KINDS.index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == place)).cast("long")


def spelled(spans: str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with its ``spans``, sorted by start, replaced by their kinds in brackets; overlapping ones count as one, of the first's kind."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def replaced(pieces: Column, done: Column) -> Column:
        parts = F.transform(spans, lambda s, i: F.when(s["start"] < F.get(done, i), F.lit("")).otherwise(
            F.concat(_part(pieces, F.get(done, i), s["start"]), F.get(names, s["kind"]))))
        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), _part(pieces, end, F.length(text)))

    ends = F.transform(spans, lambda s: s["end"])
    return F.when(F.size(spans) == 0, text).otherwise(_bound(_pieces(text), lambda pieces: _bound(
        _running(ends, lambda a, b: F.greatest(a, b)), lambda done: replaced(pieces, done))))

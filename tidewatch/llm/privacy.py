"""Personal data in texts, and the terms that give it away, by DataFrame expressions alone.

Emails, IP addresses, payment cards and phone numbers are found by pattern.
Beyond these, a term can reveal who or what was removed: the name that always
stands beside one address.  For terms near such data, the corpus tells how
often term and value occur together, and how often the term occurs at all.  A
term that makes a value much more likely than it is overall is removed too,
wherever it stands.

Defined results: a null text counts as empty and has no spans; rows may share
an id; spans count code points and exclude their end; an empty table gives no rows.
A column named ``spans`` is replaced by the spans found; all others pass through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved, stored

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"
#: Letters that make a term; shorter runs reveal nothing.
TERM = r"\p{L}{3,}"
#: Terms on either side of a value that may reveal it, and the text they are looked for in.
NEAR_TERMS = 4
NEAR_CHARACTERS = 120


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


#: Values summed up together, so that a sum over the first n of many takes few steps.
BLOCK = 256


def _with_blocks(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Whole numbers, at least one, together with what ``combine`` makes of each block of them."""

    def both(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda b: F.aggregate(F.slice(values, b * BLOCK + 1, F.lit(BLOCK)), F.lit(0), combine))
        return F.struct(values.alias("values"), blocks.alias("blocks"))

    return _bound(values, both)


def _of_first(blocked: Column, n: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of the first ``n`` values."""
    whole = F.floor(n / BLOCK).cast("int")
    before = F.aggregate(F.slice(blocked["blocks"], F.lit(1), whole), F.lit(0), combine)
    return F.aggregate(F.slice(blocked["values"], whole * BLOCK + 1, n - whole * BLOCK), before, combine)


def _add(a: Column, b: Column) -> Column:
    return a + b


def _greater(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: For each kind a quick test of the text, the pattern, and the test of a match.  Possessive repeats and the start
#: of an address (the last match's end, or no address character before it) keep long texts from being retried.
KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
        r"[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9]){15}",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value)),
    ),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(8, 15)),
}


def find_spans(text: Column, kind: str, pattern: Column, valid: Callable[[Column], Column]) -> Column:
    """Leftmost non-overlapping matches that are valid; their places follow from the text between matches."""

    def located(parts: Column) -> Column:
        hits = F.filter(F.transform(parts["found"], lambda v, i: F.struct(i.alias("i"), v.alias("value"))), lambda hit: valid(hit["value"]))
        # From the start of one match to the start of the next.
        found = F.concat(F.array(F.lit("")), parts["found"])
        steps = F.zip_with(found, parts["between"], lambda match, after: F.length(match) + F.length(after))

        def placed(steps: Column) -> Column:
            def span(hit: Column) -> Column:
                start = _of_first(steps, hit["i"] + 1, _add)
                return _bound(start, lambda at: F.struct(F.lit(kind).alias("kind"), at.alias("start"), (at + F.length(hit["value"])).alias("end"), hit["value"].alias("value")))

            return F.transform(hits, span)

        return F.when(F.size(hits) > 0, _bound(_with_blocks(steps, _add), placed)).otherwise(F.array().cast(SPAN_TYPE))

    parts = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    return _bound(parts, located)


def base_spans(text: Column) -> Column:
    """Spans of all kinds, by kind as listed and then by start."""
    nothing = F.array().cast(SPAN_TYPE)
    return F.concat(
        *(F.when(text.rlike(hint), find_spans(text, kind, F.lit(pattern), valid)).otherwise(nothing) for kind, (hint, pattern, valid) in KINDS.items())
    )


def revealing_terms(docs: DataFrame, spans: DataFrame, least_contexts: int = 3, least_share: float = 0.5, least_bits: float = 5.0) -> DataFrame | None:
    """``(id, terms)``: the terms to remove from each document; None if there is no such term.

    ``docs`` has ``(id, text)``, ``spans`` has ``(row, letters, span, near)`` for
    each value found: ``row`` tells rows of documents apart, ``letters`` is a hash
    of all letters of the text, ``near`` are the terms around the value.  A term
    reveals a value that it stands beside in ``least_contexts`` documents whose
    letters differ, that it stands beside in at least ``least_share`` of the
    documents with the term, and that the term makes likelier by ``least_bits``
    bits.  Copies count in each of these numbers of documents, but are no further
    evidence, nor are those that differ in numbers alone.
    """
    beside = spans.select("row", "letters", F.lower("span.value").alias("value"), F.explode(F.array_distinct("near")).alias("term")).distinct()
    together = beside.groupBy("term", "value").agg(F.count_distinct("letters").alias("contexts"), F.count("*").alias("together"))
    candidates = saved(together.filter(F.col("contexts") >= least_contexts))
    if candidates.isEmpty():
        return None
    words = docs.select("id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    counted = words.groupBy("term").agg(F.count("*").alias("with_term"))
    values = spans.select("row", F.lower("span.value").alias("value")).distinct().groupBy("value").agg(F.count("*").alias("with_value"))
    everything = docs.agg(F.count("*").alias("docs"))
    share = F.col("together") / F.col("with_term")
    flagged = stored(
        candidates.join(counted, "term")
        .join(values, "value")
        .crossJoin(F.broadcast(everything))  # one row
        .filter((share >= least_share) & (F.log2(share * F.col("docs") / F.col("with_value")) >= least_bits))
        .select("term")
        .distinct()
    )
    if flagged.isEmpty():
        return None
    return stored(words.join(flagged, "term", "left_semi").groupBy("id").agg(F.sort_array(F.collect_set("term")).alias("terms")))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``spans``: all personal data by kind and start, then the terms that reveal it as kind ``term``."""
    others = [c for c in docs.columns if c != "spans"]
    text = F.coalesce(F.col(text_column), F.lit(""))
    based = docs.select(*(docs[c] for c in others), base_spans(text).alias("spans"))

    def words(part: Column) -> Column:
        return F.regexp_extract_all(F.lower(part), F.lit(TERM), F.lit(0))

    span = F.col("span")
    letters = F.xxhash64(F.regexp_replace(F.lower(text), r"\P{L}++", ""))
    each = docs.select(F.monotonically_increasing_id().alias("row"), letters.alias("letters"), text.alias("text"), base_spans(text).alias("found"))
    found = each.select("row", "letters", "text", F.explode("found").alias("span"))
    first = F.greatest(span["start"] - NEAR_CHARACTERS, F.lit(0))
    before = F.reverse(F.slice(F.reverse(words(F.col("text").substr(first + 1, span["start"] - first))), 1, NEAR_TERMS))
    after = F.slice(words(F.col("text").substr(span["end"] + 1, F.lit(NEAR_CHARACTERS))), 1, NEAR_TERMS)
    near = saved(found.select("row", "letters", "span", F.concat(before, after).alias("near")))
    terms = revealing_terms(docs.select(F.col(id_column).alias("id"), text.alias("text")), near)
    if terms is None:
        return based
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("revealing", "|"), F.lit(r")(?!\p{L})"))
    more = F.when(F.col("revealing").isNotNull(), find_spans(text, "term", pattern, lambda value: F.lit(True))).otherwise(F.array().cast(SPAN_TYPE))
    marked = based.join(terms.select(F.col("id").alias("revealed_id"), F.col("terms").alias("revealing")), F.col(id_column) == F.col("revealed_id"), "left")
    return marked.withColumn("spans", F.concat("spans", more)).select(*others, "spans")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap give one mark."""

    def cut(ordered: Column) -> Column:
        return _bound(_with_blocks(F.transform(ordered, lambda s: s["end"]), _greater), lambda ends: joined(ordered, ends))

    def joined(ordered: Column, ends: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            def after(done: Column) -> Column:
                kept = F.concat(text.substr(done + 1, span["start"] - done), F.lit("["), F.upper(span["kind"]), F.lit("]"))
                return F.when(span["start"] >= done, kept).otherwise("")

            return _bound(_of_first(ends, i, _greater), after)

        last = F.aggregate(ordered, F.lit(0), lambda end, s: F.greatest(end, s["end"]))
        return F.concat(F.array_join(F.transform(ordered, piece), ""), text.substr(last + 1, F.length(text)))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, _bound(by_start, cut)).otherwise(text)

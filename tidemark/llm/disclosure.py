"""Personal data in texts: exact patterns, and the terms that give it away.

The patterns find e-mail and IP addresses, card and phone numbers.  Each
distinct value is a protected entity.  How strongly a word reveals an
entity is estimated from the corpus: the bits of information that are still
missing to name the entity once the word is known.  There are none if every
text with the word also holds the entity, one if half of them do.  Words that
leave fewer bits than one threshold are generalised, and than a second one
removed, wherever they stand in the entity's documents.  The rest of the
corpus has no say in this, so a text's result doesn't change as others are added.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.expressions import let
from tidemark.llm.storage import Scratch

# Possessive quantifiers and the look-behinds keep each search linear in the
# text; the matches are the same as without them.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
          r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?+[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_WORD = r"\p{L}{3,}+"

#: Pattern kinds, in the order that breaks ties between spans that start together.
KINDS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class Disclosure:
    """When a word in an entity's documents counts as revealing it."""

    #: Texts without the entity that are imagined beside those with the word, so that
    #: a few sightings prove nothing.
    prior: float = 3.0
    #: Most bits that a word may leave hidden to be generalised or removed.
    generalise: float = 1.0
    remove: float = 0.4


#: Results that are gathered in one array before it joins the others.
_CHUNK = 256


def _collected(n: Column, kind: str, step: Callable[[Column, Column, Column], tuple[Column, Column, Column]],
               view: Callable[[Column, Column], Column] = lambda at, last: F.lit(0)) -> Column:
    """An array of type ``kind`` with what ``step`` finds at 0 to ``n`` - 1; ``n`` is at least 1.

    ``step`` takes the place reached in the text, the index, and the chunk's
    ``view``.  It returns the new place, whether there is a result, and the
    result.  An array that grows is copied each time, so results are
    gathered in chunks, and the work stays in proportion to the text.
    """
    def chunk(acc: Column, k: Column) -> Column:
        last = F.least(k * _CHUNK + _CHUNK, n) - 1

        def one(own: Column, at: Column, seen: Column) -> Column:
            reached, there, result = step(own["at"], at, seen)
            return F.struct(reached.alias("at"), F.when(
                there, F.concat(own["out"], F.array(result))).otherwise(own["out"]).alias("out"))

        part = let(view(acc["at"], last), lambda seen: F.aggregate(
            F.sequence(k * _CHUNK, last), F.struct(acc["at"].alias("at"), F.expr(f"cast(array() as {kind})").alias("out")),
            lambda own, at: one(own, at, seen)))
        return let(part, lambda p: F.struct(p["at"].alias("at"), F.concat(acc["out"], F.array(p["out"])).alias("out")))

    zero = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{kind}>)").alias("out"))
    chunks = F.sequence(F.lit(0), F.floor((n - 1) / _CHUNK).cast("int"))
    return F.aggregate(chunks, zero, chunk, lambda acc: F.flatten(acc["out"]))


def _found(text: Column, pattern: str, valid) -> Column:
    """Spans of the pattern's matches that pass ``valid``: start, end and value."""
    kind = "array<struct<start:int,end:int,value:string>>"
    nothing = F.expr(f"cast(array() as {kind})")

    def walk(gaps: Column, hits: Column) -> Column:
        def step(reached: Column, at: Column, _: Column) -> tuple[Column, Column, Column]:
            value, start = F.get(hits, at), reached + F.char_length(F.get(gaps, at))
            end = start + F.char_length(value)
            return end, valid(value), F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        return _collected(F.size(hits), kind, step)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) == 0, nothing).otherwise(let(F.split(text, pattern), lambda gaps: walk(gaps, hits))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """14 to 19 digits whose check digit is right."""
    def total(digits: Column) -> Column:
        def digit(at: Column) -> Column:
            d = F.ascii(F.substr(digits, -at, F.lit(1))) - 48
            twice = F.when(at % 2 == 0, 2 * d).otherwise(d)
            return F.when(twice > 9, twice - 9).otherwise(twice)
        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, at: acc + digit(at))
    return let(_digits(value), lambda d: F.length(d).between(14, 19) & (
        F.when(F.length(d).between(14, 19), total(d) % 10).otherwise(1) == 0))


def _octets(value: Column) -> Column:
    """No part above 255; leading zeros don't count."""
    return F.forall(F.split(value, r"\."), lambda part: let(
        F.regexp_replace(part, "^0+", ""), lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255"))))


def personal_spans(text: Column) -> Column:
    """Spans of all four kinds in ``text``, by start and then kind; null counts as empty.

    Within a kind, matches are the leftmost ones that don't overlap.  A
    match that fails its test is dropped.  Places count code points.
    """
    text = F.coalesce(text, F.lit(""))
    kinds = [
        F.when(F.contains(text, F.lit("@")), _found(text, _EMAIL, lambda v: F.lit(True))),
        _found(text, _IP, _octets),
        _found(text, _CARD, _luhn),
        F.when(F.contains(text, F.lit("+")), _found(text, _PHONE, lambda v: F.length(_digits(v)).between(10, 15))),
    ]
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def marked(kind: int, spans: Column) -> Column:
        return F.transform(F.coalesce(spans, empty), lambda s: F.struct(
            s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))

    return F.sort_array(F.concat(*[marked(k, spans) for k, spans in enumerate(kinds)]))


_KEY = ("doc_id", "text_hash")


def _words(text: Column) -> Column:
    """The distinct words of ``text`` in lower case."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))
    return F.array_distinct(F.transform(found, lambda word: F.lower(word)))


def _revealing(traces: DataFrame, docs: DataFrame, rule: Disclosure, scratch: Scratch) -> DataFrame:
    """Words that reveal an entity of their text: ``text_hash``, ``term`` and ``kind``.

    All counts are of distinct texts, so copies neither make nor hide evidence.
    """
    holding = traces.where("held is not null").dropDuplicates(["text_hash"])
    near = holding.select("text_hash", F.explode(F.array_distinct(F.transform(
        "spans", lambda s: F.xxhash64(F.lower(s["value"]))))).alias("entity"))
    entities = near.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words")).dropDuplicates(["text_hash"])
    words = texts.select(F.explode("words").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))

    def hidden(n_both: Column) -> Column:
        return F.log2((F.col("n_term") + rule.prior) / n_both)

    def common(n: str) -> Column:
        """In enough texts to reveal, or be revealed, at all."""
        return F.log2((F.col(n) + rule.prior) / F.col(n)) <= rule.generalise

    # Pairs that stay above the threshold even if they always occur together are left out early.
    together = scratch.keep(
        holding.select("text_hash", F.explode(_words(F.col("held"))).alias("term")).join(words.where(common("n_term")), "term")
        .join(near.join(entities.where(common("n_entity")), "entity"), "text_hash")
        .where(hidden(F.least("n_term", "n_entity")) <= rule.generalise), "together")
    told = together.groupBy("entity", "term", "n_term").agg(F.count(F.lit(1)).alias("n_both")) \
        .withColumn("hidden", hidden(F.col("n_both"))).where(F.col("hidden") <= rule.generalise) \
        .select("entity", "term", F.when(F.col("hidden") <= rule.remove, F.lit(len(KINDS) + 1))
                .otherwise(F.lit(len(KINDS))).alias("kind"))
    return together.select("text_hash", "entity", "term").join(told, ["entity", "term"]) \
        .groupBy("text_hash", "term").agg(F.max("kind").alias("kind"))


def _apart(spans: Column) -> Column:
    """Sorted ``spans`` without the words that overlap a pattern's match."""
    def step(reached: Column, at: Column, _: Column) -> tuple[Column, Column, Column]:
        span, word = F.get(spans, at), F.get(spans, at)["kind"] >= len(KINDS)
        # Words don't overlap each other, so only the next span can begin inside one.
        hit = (span["start"] < reached) | F.coalesce(F.get(spans, at + 1)["start"] < span["end"], F.lit(False))
        return F.when(word, reached).otherwise(F.greatest(reached, span["end"])), ~(word & hit), span
    return _collected(F.size(spans), "array<struct<start:int,kind:int,end:int>>", step)


def located(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Every row of ``docs`` as ``doc_id``, ``text_hash`` and ``spans``.

    A span has ``start``, ``kind`` and ``end``: kinds 0 to 3 are those of
    ``KINDS``, 4 is a word to generalise and 5 one to remove.  Spans are
    sorted.  Words that overlap a pattern's match are left to the pattern.
    A null text has no spans.  ``text_hash`` keeps apart documents that
    share an id.
    """
    text, scratch = F.col("text"), Scratch(docs.sparkSession, "disclosure")
    traces = scratch.keep(
        docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text, personal_spans(text).alias("spans"))
        .select(*_KEY, "spans", F.when(F.size("spans") > 0, text).alias("held")), "traces")
    own = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    words = traces.where("held is not null").dropDuplicates(["text_hash"]).select(
        "text_hash", F.explode(_found(F.col("held"), _WORD, lambda v: F.lit(True))).alias("word")) \
        .withColumn("term", F.lower("word.value")) \
        .join(_revealing(traces, docs, rule, scratch), ["text_hash", "term"]) \
        .groupBy("text_hash").agg(F.collect_list(F.struct("word.start", "kind", "word.end")).alias("words"))
    return traces.join(words, "text_hash", "left").select(*_KEY, F.when(F.col("words").isNull(), own).otherwise(
        let(F.sort_array(F.concat(own, "words")), _apart)).alias("spans"))


def personal_data(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Per row of ``docs``: how much personal data its text holds, and where.

    ``base_sha256`` digests the patterns' spans, written ``kind:start:end``
    and joined by commas.  ``spans`` lists these and the revealing words,
    whose kinds are ``general`` and ``removed``.
    """
    names = F.array(*[F.lit(k) for k in (*KINDS, "general", "removed")])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return located(docs, rule).select(
        "doc_id", *[count(k) for k in range(len(KINDS))], F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def _cleaned(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind's mark; overlapping spans become one."""
    marks = F.array(*[F.lit(m) for m in ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[TERM]", "")])

    def step(reached: Column, at: Column, seen: Column) -> tuple[Column, Column, Column]:
        span = F.get(spans, at)
        gap = F.substr(seen["text"], reached - seen["at"] + 1, span["start"] - reached)
        return F.greatest(reached, span["end"]), span["start"] >= reached, F.concat(gap, F.get(marks, span["kind"]))

    def view(reached: Column, last: Column) -> Column:
        """The part of the text that a chunk of spans needs."""
        return F.struct(reached.alias("at"), F.substr(
            text, reached + 1, F.greatest(F.lit(0), F.get(spans, last)["start"] - reached)).alias("text"))

    ends = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(
        F.array_join(_collected(F.size(spans), "array<string>", step, view), ""), F.substr(text, ends + 1)))


def sanitised(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with personal data and revealing words taken out of ``text``; other columns stay.

    Null and empty texts stay as they are, and repeated rows are each cleaned.
    """
    spans = located(docs, rule).where(F.size("spans") > 0).groupBy(*_KEY).agg(F.any_value("spans").alias("_spans")) \
        .withColumnsRenamed({"doc_id": "_of", "text_hash": "_of_hash"})
    same = docs["doc_id"].eqNullSafe(spans["_of"]) & (F.xxhash64(docs["text"]) == spans["_of_hash"])
    # A match that failed beside another one can be a good one once that is gone.
    again = let(_cleaned(docs["text"], spans["_spans"]), lambda once: let(
        personal_spans(once), lambda found: _cleaned(once, found)))
    text = F.when(spans["_spans"].isNull(), docs["text"]).otherwise(again)
    return docs.join(spans, same, "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns])

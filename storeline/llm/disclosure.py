"""Find personal data, and the words that give it away, with column expressions only.

Patterns find protected entities: e-mail and IP addresses, card and phone
numbers. A word discloses an entity if knowing the word makes the entity nearly
certain. Over the whole corpus, the pointwise mutual information of word and
entity is compared with the information content of the entity: the ratio is 1
if the word occurs with this entity only, and 0 if it tells nothing. Words near
an entity in several different contexts whose ratio exceeds the threshold are
marked wherever they occur, and ``sanitised_texts`` removes them or puts a
general expression in their place.

Copies of a passage are one context, and texts that are equal but for white space
count once for words and entities, so duplicated pages disclose nothing new and
hide nothing. Only the size of the corpus counts every document.

Defined results: null counts as an empty text. Spans count code points from 0,
ends exclusive; those of different kinds may overlap, and words inside an
entity aren't marked. Rows that repeat a ``doc_id`` must repeat its text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.store import written


@dataclass(frozen=True)
class Entity:
    """A kind of protected data: its pattern, what its matches must meet, and a character each one holds."""
    kind: str
    pattern: str
    holds: Callable[[Column], Column]
    sign: str | None = None


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.split(F.reverse(_digits(value)), "").cast("array<int>")
    worth = F.transform(digits, lambda digit, at: F.when(at % 2 == 0, digit).when(digit > 4, digit * 2 - 9)
                        .otherwise(digit * 2))
    return (F.length(_digits(value)) <= 19) & (F.aggregate(worth, F.lit(0), lambda total, w: total + w) % 10 == 0)


# Possessive quantifiers and looking behind keep the search linear; the matches are those of
# the plain patterns: local@host.name, four numbers, a run of digits, + and a run of digits.
ENTITIES = (
    Entity("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
           lambda value: F.lit(True), "@"),
    Entity("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
           lambda value: value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}")),
    Entity("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+", _is_card),
    Entity("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(10, 15), "+"),
)
WORD = r"(?<!\S)\p{L}[\p{L}'-]{2,40}(?=[\s.,;:!?)]|$)"
CONTEXT = 60
BLOCK = 200
PART = 1000
SPAN = "array<struct<begin: long, rank: int, end: long, kind: string, value: string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where ``use`` names it for every element of a list."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: Column) -> Column:
    """Places and texts of all matches: lengths of what lies between them add up to where they begin."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value")), 1, F.size(found))
    match_list = "array<struct<begin: long, end: long, value: string>>"

    def step(seen: Column, one: Column) -> Column:
        begin = seen["at"] + F.length(one["gap"])
        end = begin + F.length(one["value"])
        return F.struct(end.alias("at"), F.concat(seen["out"], F.array(F.struct(
            begin.alias("begin"), end.alias("end"), one["value"].alias("value")))).alias("out"))

    def empty(at: Column) -> Column:
        return F.struct(at.cast("long").alias("at"), F.array().cast(match_list).alias("out"))

    # Adding to a list copies it, so matches are added to short lists, which are joined at the end.
    def blocks(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(found), F.lit(BLOCK)), lambda first: F.slice(found, first + 1, BLOCK))

    folded = F.aggregate(_once(steps, blocks), F.array(empty(F.lit(0))), lambda seen, block: F.concat(seen, F.array(
        F.aggregate(block, empty(F.element_at(seen, -1)["at"]), step))))
    return F.flatten(F.transform(folded, lambda block: block["out"]))


def _entity_spans(text: Column) -> Column:
    kinds = []
    for rank, entity in enumerate(ENTITIES):
        occurs = F.contains(text, F.lit(entity.sign)) if entity.sign else text.rlike(entity.pattern)
        valid = F.filter(matches(text, F.lit(entity.pattern)), _meets(entity))
        kinds.append(F.when(occurs, _as_spans(valid, entity.kind, rank)).otherwise(F.array().cast(SPAN)))
    return F.array_sort(F.concat(*kinds))


def _meets(entity: Entity) -> Callable[[Column], Column]:
    return lambda match: entity.holds(match["value"])


def _as_spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["begin"].alias("begin"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        m["value"].alias("value"))).cast(SPAN)


def protected_entities(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, entities, contexts``: the spans of every document and the text around each."""
    text = F.coalesce("text", F.lit(""))

    def piece(parts: Column, begin: Column, length: Column) -> Column:
        """At most ``CONTEXT`` characters from ``begin`` on, without walking through the text up to there."""
        part = F.floor(begin / PART).cast("int")
        near = F.concat_ws("", F.get(parts, part), F.get(parts, part + 1))
        return F.substring(near, (begin % PART).cast("int") + 1, length)

    def contexts(parts: Column) -> Column:
        return F.transform("entities", lambda e: F.concat_ws(
            " ", piece(parts, F.greatest(e["begin"] - CONTEXT, F.lit(0)), F.least(e["begin"], F.lit(CONTEXT)).cast("int")),
            piece(parts, e["end"], F.lit(CONTEXT))))

    around = F.when(F.size("entities") > 0, _once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)), contexts)) \
        .otherwise(F.array().cast("array<string>"))
    return documents.select("doc_id", "text", _entity_spans(text).alias("entities")).select(
        "doc_id", _text_key().alias("text_key"), "entities", around.alias("contexts"))


def _text_key() -> Column:
    """Equal for copies of a text, whatever their white space."""
    return F.xxhash64(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", ""))


def disclosing_words(documents: DataFrame, entities: DataFrame, threshold: float, min_contexts: int) -> DataFrame:
    """``word, ratio`` for the words that disclose an entity, with the documents that hold them (``doc_id``)."""
    near = (entities.where(F.size("entities") > 0)
            .select("text_key", F.explode(F.arrays_zip("entities", "contexts")).alias("found"))
            .select("text_key", F.lower("found.entities.value").alias("entity"), F.col("found.contexts").alias("context")))
    near_words = near.select("text_key", "entity", "context", F.explode(F.array_distinct(_words(F.col("context")))).alias("word"))
    known = near.select("entity", "text_key").distinct().groupBy("entity").agg(F.count("*").alias("entity_texts"))
    pairs = (near_words.groupBy("entity", "word")
             .agg(F.countDistinct("context").alias("contexts"), F.countDistinct("text_key").alias("together"))
             .where(F.col("contexts") >= min_contexts).drop("contexts"))
    # A word is in at least as many texts as it is near entities in. That alone rules out common
    # words, whose texts then needn't be listed.
    least_texts = near_words.select("text_key", "word").distinct().groupBy("word").agg(F.count("*").alias("word_texts"))
    total = written(documents.agg(F.count("*").alias("texts")), "text-count")
    pairs = pairs.join(known, "entity").join(F.broadcast(total))
    pairs = written(pairs.join(least_texts, "word").where(_ratio() > threshold).drop("word_texts"), "entity-words")
    words = pairs.select("word").distinct()
    holders = written(documents.select("doc_id", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
                      .join(words, "word", "left_semi"), "word-holders")
    spread = (holders.join(entities.select("doc_id", "text_key"), "doc_id").select("word", "text_key").distinct()
              .groupBy("word").agg(F.count("*").alias("word_texts")))
    telling = (pairs.join(spread, "word").groupBy("word").agg(F.max(_ratio()).alias("ratio"))
               .where(F.col("ratio") > threshold))
    return holders.join(telling, "word")


def _ratio() -> Column:
    """log p(entity | word) against the information content of the entity, -log p(entity)."""
    given = F.log(F.least(F.col("together") / F.col("word_texts"), F.lit(1.0)))
    content = F.log(F.col("texts") / F.col("entity_texts"))
    return F.when(F.col("texts") > F.col("entity_texts"), 1 + given / content).otherwise(0.0)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def find_personal_data(documents: DataFrame, threshold: float = 0.9, min_contexts: int = 3) -> DataFrame:
    """``doc_id, spans`` of every document: entities, and as kind ``term`` the words that disclose one."""
    entities = written(protected_entities(documents), "protected-entities")
    telling = disclosing_words(documents, entities, threshold, min_contexts)
    # Small enough for most corpora that the planner may send it to the texts instead of moving them.
    held = written(telling.groupBy(F.col("doc_id").alias("holder"))
                   .agg(F.array_join(F.array_sort(F.collect_set("word")), "|").alias("words")), "disclosing-words")
    pattern = F.concat(F.lit(r"(?iu)(?<!\S)(?:"), F.col("words"), F.lit(r")(?=[\s.,;:!?)]|$)"))
    terms = (documents.select("doc_id", "text").join(held, F.col("doc_id") == F.col("holder"))
             .select("holder", _as_spans(matches(F.col("text"), pattern), "term", len(ENTITIES)).alias("terms"))
             .groupBy("holder").agg(F.first("terms").alias("terms")))
    outside = F.filter("terms", lambda t: ~F.exists("entities", lambda e: (t["begin"] < e["end"]) & (e["begin"] < t["end"])))
    spans = F.array_sort(F.concat("entities", F.coalesce(outside, F.array().cast(SPAN))))
    return (entities.select("doc_id", "entities").join(terms, F.col("doc_id") == F.col("holder"), "left")
            .select("doc_id", spans.alias("spans")))


def sanitised_texts(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, text`` with entities replaced by their kind and disclosing words by a general expression."""
    def cut(seen: Column, span: Column) -> Column:
        kept = F.substring("text", seen["at"].cast("int") + 1, (span["begin"] - seen["at"]).cast("int"))
        general = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        overlaps = span["begin"] < seen["at"]
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                        F.when(overlaps, seen["out"]).otherwise(F.concat(seen["out"], kept, general)).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    text = F.aggregate("spans", start, cut, lambda seen: F.concat(
        seen["out"], F.substring("text", seen["at"].cast("int") + 1, F.length("text"))))
    return documents.select("doc_id", "text").join(found, "doc_id").select("doc_id", text.alias("text"))

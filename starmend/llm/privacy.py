"""Personal data, and the terms around it that give it away.

E-mail and IP addresses, card and phone numbers are found by their form. A term
near such an entity can reveal it even once the entity is masked, if corpus
statistics tie the two together: its disclosure is the mutual information of
term and entity as a share of the entity's own information, 1 where the term
never stands without the entity. Terms above one threshold are generalised,
above a higher one removed. All steps are column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmend.llm.quality import let
from starmend.operators.sizing import broadcast_if_small
from starmend.sources.locations import shared_root

# A match begins at the start of a run of its characters, or where the match before it ended; with that and
# possessive repeats, long runs take linear time and give the same matches.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TERM = r"\p{L}{4,}"
REACH = 80  # characters on either side of an entity whose terms are weighed; those that disclose it are marked in the whole text
LEAST_CONTEXTS = 5
GENERALISE, REMOVE = 0.8, 0.95
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "related": "[TERM]", "revealing": ""}
SPANS = "array<struct<start:bigint,kind:string,end:bigint>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: from the right, every second digit doubled, a multiple of 10."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def is_card(value: Column) -> Column:
    return let(digits(value), lambda d: F.length(d).between(12, 19) & passes_luhn(d))


# Kinds in the order that ranks spans with the same start: pattern, and what a match must also satisfy.
KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda m: F.lit(True)),
    "ip": (IP, lambda m: F.rlike(m, F.lit(rf"^{PART}(?:\.{PART}){{3}}$"))),
    "card": (CARD, is_card),
    "phone": (PHONE, lambda m: F.length(digits(m)).between(9, 15)),
}


def matches(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] = Column.isNotNull) -> Column:
    """Every match of ``pattern`` in ``text`` whose value satisfies ``keep``, as an array of (start, kind, end, value), in code points.

    Splitting at the pattern gives the text between matches, so the lengths of
    both, added up, are the matches' places.
    """
    hit = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.expr("cast(array() as array<struct<start:bigint,kind:string,end:bigint,value:string>>)")

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        # What follows the last match has no value, and adds no span.
        return F.struct(F.coalesce(end, start).alias("at"), F.when(keep(x["value"]), F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(hit, begin, place, lambda s: s["found"])).otherwise(none)


def entities(text: Column) -> Column:
    """All personal data in ``text``, in order of start and then of KINDS, each with its value."""

    def of_kind(kind: str) -> Column:
        pattern, valid = KINDS[kind]
        return F.filter(matches(text, pattern, kind), lambda m: valid(m["value"]))

    rank = F.array(*map(F.lit, KINDS))
    ranked = F.transform(F.concat(*map(of_kind, KINDS)), lambda m: F.struct(m["start"], F.array_position(rank, m["kind"]).alias("rank"), m.alias("m")))
    return F.transform(F.sort_array(ranked), lambda r: r["m"])


def _terms_near(found: DataFrame) -> DataFrame:
    """(id, entity, context, term) of each term near an entity, for rows (id, text, e); an entity without has a null term."""
    e, text = F.col("e"), F.col("text")
    begin = F.greatest(e["start"] - REACH, F.lit(0))
    before = F.substring(text, (begin + 1).cast("int"), (e["start"] - begin).cast("int"))
    after = F.substring(text, (e["end"] + 1).cast("int"), F.lit(REACH))
    # A term cut by the outer edge is left out.
    letter = F.lit(r"^\p{L}")
    cut_left = (begin > 0) & F.rlike(F.substring(text, begin.cast("int"), F.lit(1)), letter)
    cut_right = F.rlike(F.substring(text, (e["end"] + REACH + 1).cast("int"), F.lit(1)), letter)
    left = F.filter(matches(before, TERM, "term"), lambda m: (m["start"] > 0) | ~cut_left)
    right = F.filter(matches(after, TERM, "term"), lambda m: (m["end"] < REACH) | ~cut_right)
    near = F.transform(F.concat(left, right), lambda m: F.lower(m["value"]))
    context = F.xxhash64(F.substring(before, -REACH // 2, REACH // 2), F.substring(after, 1, REACH // 2))
    return found.select("id", F.lower(e["value"]).alias("entity"), context.alias("context"), F.explode_outer(near).alias("term"))


def revealing_terms(docs: DataFrame) -> DataFrame:
    """(id, extra): terms, with their kind, that disclose an entity of the same text, for rows (id, text).

    Probabilities are shares of different texts. A pair of term and entity counts from
    LEAST_CONTEXTS different surroundings on, so that copies of one text prove
    nothing.
    """
    shared_root(docs.sparkSession)
    found = docs.select("id", "text", F.explode(entities(F.col("text"))).alias("e"))
    near = _terms_near(found).checkpoint()
    together = near.where("term is not null").groupBy("entity", "term", "context").agg(F.count(F.lit(1))).groupBy("entity", "term").agg(F.count(F.lit(1)).alias("contexts"))
    pairs = together.where(F.col("contexts") >= LEAST_CONTEXTS).select("entity", "term").checkpoint()
    holders = near.select("entity", "id").distinct()
    with_entity = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    words = docs.select("id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    words = words.join(broadcast_if_small(pairs.select("term").distinct()), "term").distinct().checkpoint()
    with_term = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    shared = holders.join(broadcast_if_small(pairs), "entity").join(words, ["id", "term"]).select("entity", "term", "id").checkpoint()
    both = shared.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both"))
    texts = docs.select("id").distinct().agg(F.count(F.lit(1)).alias("n"))
    counted = both.join(with_entity, "entity").join(with_term, "term").crossJoin(F.broadcast(texts))
    information = F.log(F.col("n") / F.col("n_entity"))
    mutual = F.log(F.col("n_both") * F.col("n") / (F.col("n_term") * F.col("n_entity")))
    strong = counted.select("entity", "term", (mutual / F.nullif(information, F.lit(0.0))).alias("disclosure")).where(F.col("disclosure") >= GENERALISE)
    kind = F.when(F.col("disclosure") >= REMOVE, "revealing").otherwise("related")
    found = shared.join(strong, ["entity", "term"]).select("id", F.struct("term", kind.alias("kind")).alias("t"))
    return found.groupBy("id").agg(F.collect_set("t").alias("extra"))


def _places(text: Column, terms: Column) -> Column:
    """Spans of all places in ``text`` of ``terms``, an array of (term, kind)."""
    names = F.transform(terms, lambda t: t["term"])
    found = matches(text, TERM, "term", lambda value: F.array_contains(names, F.lower(value)))
    of_kind = lambda m: F.transform(F.filter(terms, lambda t: t["term"] == F.lower(m["value"])), lambda t: F.struct(m["start"], t["kind"], m["end"]))
    return F.when(terms.isNotNull(), F.flatten(F.transform(found, of_kind))).otherwise(F.expr(f"cast(array() as {SPANS})"))


def find_private(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``private``: an array of (start, kind, end), in code points, end exclusive, by start.

    Kinds are those of KINDS, and ``related`` or ``revealing`` for a term that
    discloses an entity of the text, wherever it stands. Spans of different kinds may overlap. Null and
    empty texts have none. A column named ``private`` is replaced.
    """
    identity, body = F.xxhash64(F.col(f"`{text}`")), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    extra = revealing_terms(docs.where(f"`{text}` is not null").select(identity.alias("id"), F.col(f"`{text}`").alias("text"))).checkpoint()
    key, more = "_text_id", "_extra"
    while {key, more} & set(docs.columns):
        key, more = f"{key}_", f"{more}_"
    joined = docs.withColumn(key, identity).join(broadcast_if_small(extra.select(F.col("id").alias(key), F.col("extra").alias(more))), key, "left")
    own = F.transform(entities(body), lambda m: F.struct(m["start"], m["kind"], m["end"]))
    # A stable order: by start, then base kinds as listed, then the others.
    rank = F.array(*map(F.lit, MASKS))
    ranked = F.transform(F.concat(own, _places(body, F.col(more))), lambda m: F.struct(m["start"], F.array_position(rank, m["kind"]).alias("rank"), m.alias("m")))
    return joined.withColumn("private", F.transform(F.sort_array(ranked), lambda r: r["m"])).drop(key, more)


def mask_private(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs``, columns unchanged, with personal data in ``text`` replaced by its kind, as in "[EMAIL]".

    Related terms become "[TERM]" and revealing ones go. Of overlapping spans
    the first decides. Null stays null.
    """
    renamed = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)))
    column = f"c{docs.columns.index(text)}"
    body, spans = F.col(column), F.col("private")
    masks = F.create_map(*(F.lit(x) for pair in MASKS.items() for x in pair))

    def replace(state: Column, m: Column) -> Column:
        piece = F.substring(body, (state["at"] + 1).cast("int"), (m["start"] - state["at"]).cast("int"))
        added = F.concat(state["parts"], F.array(piece, masks[m["kind"]]))
        free = m["start"] >= state["at"]
        return F.struct(F.when(free, m["end"]).otherwise(state["at"]).alias("at"), F.when(free, added).otherwise(state["parts"]).alias("parts"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    finish = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(body, (s["at"] + 1).cast("int"), F.length(body)))
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, begin, replace, finish)).otherwise(body)
    out = find_private(renamed, column).withColumn(column, masked)
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))

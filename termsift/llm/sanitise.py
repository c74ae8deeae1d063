"""Finding and generalising personal data, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  A word can reveal such an entity as well: a name that the corpus
only ever shows beside one phone number.  How strongly a word reveals an
entity is estimated from their co-occurrence over the whole corpus, and words
above the disclosure thresholds are generalised like the entities themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.text_columns import WORD_CHARACTER, words
from termsift.session import stored

# Forms of personal data, in the order in which spans with equal starts are
# listed.  Each pattern matches in linear time: a run of characters is tried
# from its beginning only, since no later beginning in it can do better.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without these has no such data.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
_SPAN = "struct<start:int, end:int, kind:string, found:string>"


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    numbers = F.transform(F.reverse(F.split(digits, "")), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, spans: Column) -> Column:
    """The spans that are what they look like."""
    return F.filter(spans, lambda span: _is_valid(kind, span["found"]))


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 2) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def find_all(text: Column, pattern: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of spans in code points, end exclusive."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    start = lambda acc, p: acc["at"] + F.length(p["gap"])

    def step(acc: Column, p: Column) -> Column:
        end = start(acc, p) + F.length(p["found"])
        span = F.struct(start(acc, p).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), p["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    # The piece after the last match has no match of its own.
    matched = F.filter(pieces, lambda p: p["found"].isNotNull())
    return F.when(F.size(found) > 0, F.aggregate(matched, none, step, lambda acc: acc["spans"]))


def entity_spans(text: Column) -> dict[str, Column]:
    """The valid spans of each kind; null where a text has none of its form."""
    out = {}
    for kind, pattern in KINDS.items():
        spans = _valid(kind, find_all(text, F.lit(pattern), kind))
        likely = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else text.rlike("[0-9][ -]?[0-9]")
        out[kind] = F.when(likely, spans)
    return out


def in_order(*spans: Column) -> Column:
    """All spans by start, then kind as listed in ``KINDS``, then other kinds."""
    place = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    every = F.flatten(F.array(*(F.coalesce(s, F.array().cast(f"array<{_SPAN}>")) for s in spans)))
    keyed = F.transform(every, lambda s: F.struct(s["start"], F.coalesce(place[s["kind"]], F.lit(len(KINDS))), s["end"], s.alias("s")))
    return F.transform(F.sort_array(keyed), lambda k: k["s"])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def revealing_words(
    documents: DataFrame, entities: DataFrame, reach: int = 60, min_contexts: int = 3, min_share: float = 0.5, min_bits: float = 8.0
) -> DataFrame:
    """``(term, entity, share, bits)`` of the words that give an entity away.

    ``documents`` is ``(text_key, text)``, where repeated texts count once, and
    ``entities`` the texts with spans, each once.  A word is revealing if at least ``min_share`` of the
    texts that have it show it within ``reach`` characters of the entity,
    which tells an observer at least ``min_bits`` bits, and if it does so in
    ``min_contexts`` different surroundings (copies of one text count once).
    """
    spans = entities.select("text_key", F.concat(F.lit(" "), "text", F.lit(" ")).alias("text"), F.explode("spans").alias("s"))
    # One character more than the reach, which tells whether the word at the rim is whole.
    before = F.substring("text", F.greatest(F.lit(1), F.col("s.start") + 1 - reach), F.least(F.lit(reach), F.col("s.start")) + 1)
    after = F.substring("text", F.col("s.end") + 2, F.lit(reach + 1))
    whole = F.regexp_replace(before, f"^{WORD_CHARACTER}+", ""), F.regexp_replace(after, rf"{WORD_CHARACTER}+\z", "")
    near = spans.select(
        F.col("s.found").alias("entity"),
        "text_key",
        F.xxhash64(F.right(before, F.lit(20)), F.left(after, F.lit(20))).alias("context"),
        F.concat(*map(words, whole)).alias("near"),
    )
    pairs = near.select("entity", "text_key", "context", F.explode(F.array_distinct(F.transform("near", _bare))).alias("term"))
    seen = F.count_distinct("context").alias("contexts"), F.count_distinct("text_key").alias("together")
    pairs = pairs.where("term != ''").groupBy("term", "entity").agg(*seen)
    pairs = stored(pairs.where(F.col("contexts") >= min_contexts), "entity-terms")
    shown = documents.select("text_key", F.explode(F.array_distinct(F.transform(words(F.col("text")), _bare))).alias("term"))
    shown = shown.join(pairs.select("term").distinct(), "term", "left_semi")
    frequency = shown.groupBy("term").agg(F.count_distinct("text_key").alias("documents"))
    known = near.groupBy("entity").agg(F.count_distinct("text_key").alias("with_entity"))
    share = F.col("together") / F.col("documents")
    everything = documents.agg(F.count_distinct("text_key").alias("everything"))
    scored = pairs.join(frequency, "term").join(known, "entity").crossJoin(F.broadcast(everything))
    bits = F.log2(share * F.col("everything") / F.col("with_entity"))
    scored = scored.select("term", "entity", share.alias("share"), bits.alias("bits"))
    return scored.where((F.col("share") >= min_share) & (F.col("bits") >= min_bits))


def _bare(word: Column) -> Column:
    """A word in lower case without punctuation around it; empty if it has digits or signs inside."""
    trimmed = F.lower(F.regexp_extract(word, r"^[^\p{L}\p{N}]*+([\p{L}'-]*\p{L})[^\p{L}\p{N}]*$", 1))
    return trimmed


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds) -> DataFrame:
    """``(<id_col>, entities, spans)`` for every row, in code points with exclusive ends.

    ``entities`` has the spans found by their form, ``spans`` also those of
    kind ``term``, words that reveal an entity (thresholds as in
    :func:`revealing_words`).  Spans of different kinds may overlap.  A null
    text is empty and has none.  Equal texts have equal spans.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = entity_spans(F.col("text"))
    found = rows.select("id", "text_key", *(s.alias(k) for k, s in found.items()))
    found = stored(found.select("id", "text_key", in_order(*map(F.col, KINDS)).alias("entities")), "entity-spans")

    # One text stands for its copies: the one with the smallest id.
    firsts = found.groupBy("text_key").agg(F.min("id").alias("id"))
    with_spans = stored(found.where(F.size("entities") > 0).join(firsts, ["text_key", "id"], "left_semi"), "texts-with-spans")
    entities = rows.join(with_spans.dropDuplicates(["text_key"]).drop("id").withColumnRenamed("entities", "spans"), "text_key")
    entities = entities.dropDuplicates(["text_key"])
    terms = stored(revealing_words(rows, entities, **thresholds), "revealing-words")
    if terms.isEmpty():
        return found.select(F.col("id").alias(id_col), "entities", F.col("entities").alias("spans"))

    shown = rows.select("text_key", F.explode(F.array_distinct(F.transform(words(F.col("text")), _bare))).alias("term"))
    shown = shown.join(terms.select("term").distinct(), "term").groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    quoted = F.array_join(F.transform(F.reverse(F.sort_array("terms")), lambda t: F.concat(F.lit(r"\Q"), t, F.lit(r"\E"))), "|")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), quoted, F.lit(r")(?![\p{L}\p{N}])"))
    shown = stored(shown.select("text_key", pattern.alias("pattern")), "texts-with-terms")
    extra = rows.join(shown, "text_key").dropDuplicates(["text_key"])
    extra = extra.select("text_key", find_all(F.col("text"), F.col("pattern"), "term").alias("terms"))
    joined = found.join(stored(extra, "term-spans"), "text_key", "left")
    return joined.select(F.col("id").alias(id_col), "entities", in_order(F.col("entities"), F.col("terms")).alias("spans"))


def generalise(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        between = F.substring(text, acc["end"] + 1, s["start"] - acc["end"])
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        parts = F.when(s["start"] >= acc["end"], F.concat(acc["parts"], F.array(between, label))).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["end"], s["end"]).alias("end"), parts.alias("parts"))

    finish = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["end"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, none, step, finish)).otherwise(text)


def sanitise_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds) -> DataFrame:
    """The rows of ``docs`` with personal data in their texts generalised.

    Rows with equal texts are treated alike, whatever their ids; a null text
    stays null.
    """
    columns = docs.columns
    keyed = docs.select(F.struct(*columns).alias("row")).withColumn("key", F.xxhash64(F.col("row")[text_col].cast("string")))
    texts = docs.select(F.xxhash64(F.col(text_col).cast("string")).alias("key"), F.col(text_col).alias("text"))
    spans = find_personal_data(texts, "key", "text", **thresholds).where(F.size("spans") > 0)
    spans = stored(spans.select("key", "spans").dropDuplicates(["key"]), "spans-to-generalise")
    clean = generalise(F.col("row")[text_col], F.coalesce("spans", F.array().cast(f"array<{_SPAN}>")))
    own = [clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns]
    return keyed.join(spans, "key", "left").select(*own)

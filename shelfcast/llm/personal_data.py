"""Personal data in text, and the terms that would still give it away.

Patterns find e-mail and network addresses, card and phone numbers.  Hiding those is not
enough when a rare word, a name or a project, occurs only in texts with one of them: whoever
sees the word knows the address.  How much a term discloses is measured over the corpus.  The
pointwise mutual information of term and entity, PMI(t, e) = log2 p(e|t) / p(e), is compared
with the information in the entity itself, IC(e) = -log2 p(e), where probabilities are shares
of texts.  A term whose PMI reaches a set share of IC discloses the entity and is reported, and
replaced, wherever it occurs, also in texts without the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from shelfcast.llm.components import written

KINDS = ("email", "ip", "card", "phone", "term")
# Each pattern takes whole runs of its characters, so no text is scanned twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # 12 to 19 digits that no further digit joins, with or without single blanks or hyphens.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}{3,}"
BROADCAST_ROWS = 500_000


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    parts = F.split(found, r"\.")
    in_range = F.forall(parts, lambda p: F.length(F.regexp_replace(p, "^0+(?=.)", "")) < 4) & \
        F.forall(parts, lambda p: F.coalesce(F.substring(F.regexp_replace(p, "^0+(?=.)", ""), 1, 4).try_cast("int"), F.lit(999)) <= 255)
    return (F.when(kind == 0, True).when(kind == 1, in_range).when(kind == 2, F.call_function("luhn_check", digits))
            .otherwise(F.length(digits).between(9, 15)))


def _located(matches: DataFrame) -> DataFrame:
    """doc_id, text_hash, kind, start, end and entity for each of the strings ``found`` in a text.

    ``between`` holds the pieces of text around them, one more than there are strings.
    """
    gaps = F.transform("between", F.length)
    rows = (matches.select("doc_id", "text_hash", "kind", F.posexplode(F.arrays_zip(F.col("found").alias("entity"), gaps.alias("gap"))).alias("i", "m"))
            .select("doc_id", "text_hash", "kind", "i", "m.entity", "m.gap").where("entity IS NOT NULL")
            .dropDuplicates(["doc_id", "text_hash", "kind", "i"]))
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("entity")).over(so_far)
    return (rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("entity"))
            .select("doc_id", "text_hash", "kind", "start", "end", "entity"))


def find_entities(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, kind (its number), start, end and entity.

    Positions are in characters, ends exclusive.  Null and empty texts give no rows.  Equal
    rows of ``docs`` give one set of findings.
    """
    def matches(number: int, pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        return F.when(F.col("text").rlike(pattern), F.struct(
            F.lit(number).alias("kind"), found.alias("found"), F.split("text", pattern, -1).alias("between")))

    per_kind = (docs.select("doc_id", "text")
                .select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.explode(F.array_compact(F.array(*(matches(i, PATTERNS[k]) for i, k in enumerate(KINDS[:4]))))).alias("m")))
    return _located(per_kind.select("doc_id", "text_hash", "m.*")).where(_valid(F.col("kind"), F.col("entity")))


def _without_addresses(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and text, with blanks for e-mail addresses: no other entity has letters."""
    email = PATTERNS["email"]
    blanked = F.zip_with(F.split("text", email, -1), F.regexp_extract_all("text", F.lit(email), F.lit(0)),
                         lambda piece, found: F.concat(piece, F.coalesce(F.repeat(F.lit(" "), F.length(found)), F.lit(""))))
    text = F.when(F.contains("text", F.lit("@")), F.array_join(blanked, "")).otherwise(F.col("text"))
    return docs.where("text != ''").select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"))


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(TERM), F.lit(0))


def _terms() -> Column:
    """Every term of a text once."""
    return F.explode(F.array_distinct(F.transform(_words(), F.lower))).alias("term")


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def disclosing_terms(docs: DataFrame, entities: DataFrame, share: float = 0.9, least_texts: int = 3) -> DataFrame:
    """kind, entity and term for every term whose PMI with the entity is ``share`` of its IC or more.

    A term counts only if at least ``least_texts`` different texts hold it and the entity: fewer
    prove nothing.  So entities in fewer texts are left out from the start.
    """
    texts = _without_addresses(docs)
    held = entities.select("text_hash", "kind", F.lower("entity").alias("entity")).distinct()
    often = held.groupBy("kind", "entity").agg(F.count("*").alias("n")).where(F.col("n") >= least_texts)
    held = _small(written(held.join(often, ["kind", "entity"], "left_semi"), "repeated_entities"))
    entity_count = texts.select("text_hash").join(held, "text_hash").groupBy("kind", "entity").agg(F.count("*").alias("n_entity"))
    together = written(texts.join(held, "text_hash", "left_semi").select("text_hash", _terms()).groupBy("text_hash", "term").agg(F.count("*").alias("n"))
                       .join(held, "text_hash").groupBy("kind", "entity", "term")
                       .agg(F.sum("n").alias("n_together"), F.count("*").alias("n_texts"))
                       .where(F.col("n_texts") >= least_texts), "terms_with_entities")
    term_count = texts.select(_terms()).join(_small(together.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("n_term"))
    information = -F.log2(F.col("n_entity") / F.lit(texts.count()))
    given_term = F.col("n_together") / F.col("n_term")
    return (together.join(entity_count, ["kind", "entity"]).join(term_count, "term")
            .where(information + F.log2(given_term) >= share * information).select("kind", "entity", "term"))


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where any of ``terms`` stands as a word of its own, in the columns of ``find_entities``."""
    texts = _without_addresses(docs)
    words = texts.select("text_hash", F.explode(F.array_distinct(_words())).alias("word"))
    # As spelled in the text, so that they can be looked up there again.
    spelled = written(words.join(_small(terms), F.lower("word") == F.col("term")).select("text_hash", "word").distinct(), "disclosing_words")
    few = spelled.count() <= BROADCAST_ROWS
    per_text = spelled.groupBy("text_hash").agg(F.array_join(F.collect_list("word"), "|").alias("any"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.col("any"), F.lit(r")(?!\p{L})"))
    return _located(texts.join(F.broadcast(per_text) if few else per_text, "text_hash")
                    .select("doc_id", "text_hash", F.lit(KINDS.index("term")).alias("kind"),
                            F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"), F.split("text", pattern, -1).alias("between")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, kind (name), start and end of all entities and of the terms that disclose them.

    The entities are written below the session's shared folder first, so that the texts are
    searched for them once.  ``text_hash`` is xxhash64 of the text; it tells apart rows that
    share an id.
    """
    entities = written(find_entities(docs), "personal_data")
    terms = written(disclosing_terms(docs, entities).select("term").distinct(), "disclosing_terms")
    names = F.array(*map(F.lit, KINDS))
    return (entities.union(_occurrences(docs, terms)).select("doc_id", "text_hash", "kind", "start", "end")
            .withColumn("kind", F.get(names, F.col("kind"))))


def sanitised(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by its kind in brackets.

    Where findings overlap, each replaces only what the ones before it left.
    """
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (found.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
            .where(F.col("end") > F.col("covered")).withColumn("start", F.greatest("start", "covered"))
            .groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("cuts")))

    def piece(cut: Column, i: Column) -> Column:
        previous = F.coalesce(F.get("cuts", i - 1)["end"], F.lit(0))
        return F.concat(F.substring("text", previous + 1, cut["start"] - previous), F.lit("["), F.upper(cut["kind"]), F.lit("]"))

    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(
        F.concat(F.array_join(F.transform("cuts", piece), ""), F.substring("text", F.element_at("cuts", -1)["end"] + 1, F.length("text"))))
    joined = docs.join(cuts, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.xxhash64("text") == F.col("cut_hash")), "left")
    return joined.withColumn("text", text).select(docs.columns)

"""Find personal data, and the terms that would still give it away, with built-in functions only.

Patterns find the protected entities themselves. Masking those is not enough if a word in their documents occurs
hardly anywhere else. As in C-sanitised documents (Sanchez and Batet, 2016), a term's *disclosure* of an entity is
their pointwise mutual information as a share of the entity's information content:

    disclosure = log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

It is 1 if the term only ever occurs with the entity and 0 if they are independent. Probabilities are shares
of all documents. A term that discloses too much is generalised to its first letters if that is safe, and is
removed otherwise.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickmend.llm.frames import broadcast_join_if_small, select_doc_texts, staged_result
from tickmend.operators.frames import compute_once, look_up
from tickmend.session import stage

# Possessive quantifiers and the guards against starting inside a run keep matching linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "name", "term")

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_GENERALISED_PREFIX_LENGTH = 3


def sanitise(
    docs: DataFrame,
    protected_names: Sequence[str] = (),
    max_disclosure: float = 0.9,
    min_documents: int = 2,
) -> DataFrame:
    """One row per document: `doc_id`, its `spans` of personal data, and the `text` with them replaced.

    A span has `start` and `end` (code points, the end excluded), `kind` and `replacement`. Spans are ordered by
    start and then as in `KINDS`:

    - `email`, `ip` (parts up to 255), `card` (12 to 19 digits that pass Luhn's check) and `phone` (9 to 15
      digits) are the leftmost matches of `PATTERNS`. Spans of different kinds may overlap.
    - `name` is one of `protected_names`, as whole words in any case.
    - `term` is a word whose disclosure of an entity in the same document is at least `max_disclosure`. The two
      must share at least `min_documents` documents, however far apart they stand in them. A word that lies within
      an entity is masked with it and has no span of its own. Documents without an entity are left alone.

    A null text counts as empty. Only `doc_id` and `text` are read. Repeated rows get the same result and count
    once in every statistic. Rows without a `doc_id` are left out, and an empty table stays empty.
    """
    patterns = dict(PATTERNS)
    if names := sorted(filter(None, protected_names), key=len, reverse=True):
        patterns["name"] = (
            f"(?iu)(?<!{_TERM_CHAR_PATTERN})(?:{'|'.join(map(re.escape, names))})(?!{_TERM_CHAR_PATTERN})"
        )
    texts = select_doc_texts(docs).withColumn("text", make_valid_utf8("text"))
    spans = _find_pii_spans(texts, patterns, max_disclosure, min_documents)
    found = texts.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return found.select("doc_id", "spans", _apply_edits().alias("text"))


def find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, max_disclosure: float, min_documents: int
) -> DataFrame:
    """`entity`, `term` and `disclosure` for the terms and generalised terms that reach `max_disclosure`.

    All counts cover whole documents. A pair shares no more documents than the rarer of the two has, so it is not
    counted if even that many would fall short. Of entities with the very same documents, one stands for all.
    """
    entity_bits = log2(texts.count() / col("with_entity"))

    def disclosure(with_both: Column) -> Column:
        return 1 - try_divide(log2(col("with_term") / with_both), entity_bits)

    entities = stage(_find_frequent_entities(mentions, min_documents))
    term_docs = (
        _extract_document_terms(texts)
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    terms = _extract_document_terms(
        broadcast_join_if_small(texts, entities.select("doc_id"), "doc_id", "left_semi")
    )
    terms = look_up(terms, term_docs.filter(col("with_term") >= min_documents), "term")
    together = (
        look_up(terms, entities, "doc_id")
        .filter(disclosure(least("with_entity", "with_term")) >= max_disclosure)
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(count_distinct("doc_id").alias("with_both"))
        .filter(col("with_both") >= min_documents)
    )
    scored = together.select(
        "entity", "term", disclosure(col("with_both")).alias("disclosure")
    )
    return scored.filter(col("disclosure") >= max_disclosure)


def find_entity_mentions(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """The valid matches of `patterns`: `doc_id`, `kind`, `start`, `end` and a hash of the `entity`."""
    digits = regexp_replace("value", "[^0-9]", "")
    is_valid = (
        when(
            col("kind") == "ip",
            col("value").rlike(rf"^({_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
        )
        .when(
            col("kind") == "card", length(digits).between(12, 19) & _passes_luhn(digits)
        )
        .when(col("kind") == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )
    entity = xxhash64(
        "kind",
        when(col("kind").isin("card", "phone"), digits).otherwise(lower("value")),
    )
    matches = _locate_matches(texts, patterns, when(is_valid, entity))
    return matches.filter("details IS NOT NULL").withColumnRenamed("details", "entity")


def _find_frequent_entities(mentions: DataFrame, min_documents: int) -> DataFrame:
    """Each `entity` that has at least `min_documents` documents, their number `with_entity`, and each `doc_id`.

    Entities with the same documents are revealed by the same terms, so one of them is enough. Otherwise a copied
    directory would pair each of its addresses with each of its words.
    """
    held = mentions.select("doc_id", "entity").distinct()
    docs = bit_xor(xxhash64("doc_id"))
    entities = held.groupBy("entity").agg(
        count("*").alias("with_entity"), docs.alias("docs")
    )
    recurring = entities.filter(col("with_entity") >= min_documents)
    firsts = recurring.groupBy("with_entity", "docs").agg(
        F.min("entity").alias("entity")
    )
    return look_up(held, firsts.drop("docs"), "entity")


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """The distinct rows. Only the texts of repeated ids are compared."""
    repeated = stage(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if repeated.isEmpty():
        return texts
    single, several = (
        broadcast_join_if_small(texts, repeated, "doc_id", how)
        for how in ("left_anti", "left_semi")
    )
    return single.union(stage(several.distinct()))


def _extract_document_terms(texts: DataFrame) -> DataFrame:
    """`doc_id` and `term` for each distinct term and generalised term of each text."""
    terms = compute_once(texts, terms=array_distinct(_extract_terms(col("text"))))
    return terms.select(
        "doc_id", explode(_with_generalised_terms("terms")).alias("term")
    )


@staged_result
def _find_pii_spans(
    texts: DataFrame,
    patterns: Mapping[str, str],
    max_disclosure: float,
    min_documents: int,
) -> DataFrame:
    """The ordered `spans` of each document that has any, and the `edits` that apply them without overlap."""
    texts = _deduplicate_texts(texts)
    mentions = stage(find_entity_mentions(texts, patterns))
    risky = stage(find_disclosing_terms(texts, mentions, max_disclosure, min_documents))
    masked = mentions.selectExpr(
        "doc_id", "start", "end", "kind", "concat('[', upper(kind), ']') AS replacement"
    )
    spans = masked.unionByName(
        _find_term_spans(texts, mentions, risky.drop("disclosure"))
    )
    spans = spans.withColumn("kind_no", array_position(lit(list(KINDS)), col("kind")))
    in_order = Window.partitionBy("doc_id").orderBy("start", "kind_no")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumns(
        {
            "covered": coalesce(F.max("end").over(earlier), lit(0)),
            "next_start": lead("start").over(in_order),
        }
    )
    # A general form must not give back characters that an entity's mask hides.
    unmasks = f"kind = 'term' AND (covered > start OR next_start < least(end, start + {_GENERALISED_PREFIX_LENGTH}))"
    spans = spans.filter("kind != 'term' OR end > covered")
    spans = spans.withColumn("replacement", expr(f"IF({unmasks}, '', replacement)"))
    ordered = sort_array(
        collect_list(
            struct("start", "kind_no", "end", "kind", "replacement", "covered")
        )
    )
    by_doc = spans.groupBy("doc_id").agg(
        ordered.alias("edits"), F.max("end").alias("last_end")
    )
    return by_doc.withColumn(
        "spans", transform("edits", lambda edit: edit.dropFields("kind_no", "covered"))
    )


def _find_term_spans(
    texts: DataFrame, mentions: DataFrame, risky: DataFrame
) -> DataFrame:
    """Every occurrence of a `risky` term in the documents that mention its entity."""
    exposed = look_up(mentions, risky.select("entity").distinct(), "entity")
    exposed = stage(exposed.select("doc_id", "entity").distinct())
    exposed_texts = broadcast_join_if_small(
        texts, exposed.select("doc_id"), "doc_id", "left_semi"
    )
    terms = _locate_matches(
        exposed_texts, {"term": _TERM_PATTERN}, lower("value")
    ).withColumnRenamed("details", "term")
    telling = look_up(terms, risky, "term").join(
        exposed, ["doc_id", "entity"], "left_semi"
    )
    telling = telling.withColumn("general", _generalise_term(col("term")))
    still_risky = risky.selectExpr("entity", "term AS general", "true AS is_risky")
    judged = look_up(telling, still_risky, ["entity", "general"], "left")
    return judged.groupBy("doc_id", "start", "end", "kind").agg(
        expr("min(IF(is_risky, '', general)) AS replacement")
    )


def _locate_matches(
    texts: DataFrame, patterns: Mapping[str, str], details: Column
) -> DataFrame:
    """One row per match: `doc_id`, `kind`, `start`, `end` and `details`.

    `details` may use the matched `value`. Offsets are running sums of the lengths of the matches and of the gaps
    between them, so no text is shuffled.
    """
    scans = (
        when(
            col("text").rlike(pattern),
            struct(
                lit(kind).alias("kind"),
                regexp_extract_all("text", lit(pattern), 0).alias("matches"),
                split("text", pattern).alias("gaps"),
            ),
        )
        for kind, pattern in patterns.items()
    )
    each = "transform(matches, (value, index) -> struct(index, value, gaps[index] AS before))"
    matches = texts.select("doc_id", inline(array(*scans))).select(
        "doc_id", "kind", inline(expr(each))
    )
    sized = matches.select(
        "doc_id",
        "kind",
        "index",
        length("before").alias("gap"),
        length("value").alias("size"),
        details.alias("details"),
    )
    in_order = Window.partitionBy("doc_id", "kind").orderBy("index")
    once = sized.withColumn("previous", lag("index", 1, -1).over(in_order)).filter(
        "index > previous"
    )
    ended = once.withColumn("end", F.sum(col("gap") + col("size")).over(in_order))
    return ended.selectExpr("doc_id", "kind", "end - size AS start", "end", "details")


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _generalise_term(term: Column) -> Column:
    return concat(substring(term, 1, _GENERALISED_PREFIX_LENGTH), lit("*"))


def _with_generalised_terms(terms: str) -> Column:
    return array_union(terms, transform(terms, _generalise_term))


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        weighted = substring(digits, -place, 1).cast("int") * (2 - place % 2)
        return total + when(weighted > 9, weighted - 9).otherwise(weighted)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add) % 10 == 0


def _apply_edits() -> Column:
    """`text` with its `edits` applied. Slices are cut from a fixed-width encoding, which needs no seeking."""

    def between(start: str, end: str) -> str:
        characters = (
            f"substring(wide, int(4 * {start} + 1), int(4 * ({end} - {start})))"
        )
        # The decoder swallows a leading byte order mark, so it is given one that is not the text's.
        return f"decode(concat(X'0000FEFF', {characters}), 'UTF-32')"

    pieces = f"transform(edits, edit -> concat({between('edit.covered', 'edit.start')}, edit.replacement))"
    rebuilt = f"concat(array_join({pieces}, ''), {between('last_end', 'length(text)')})"
    return expr(
        f"IF(edits IS NULL, text, transform(array(encode(text, 'UTF-32')), wide -> {rebuilt})[0])"
    )

"""Operator search, paging and identifier lookup, single and in bulk.

Bulk search never pairs every term with every operator.  Each term is
reduced to one literal n-gram it must contain; operators are indexed by the
n-grams of their lower-cased name and tax id, so the equi-join on the n-gram
yields candidates that a ``LIKE`` then verifies.  Terms that are only
wildcards probe with the empty n-gram, which every operator carries: they
match every operator anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.search import contains_pattern, matches_term
from ledgerlake.functions.taxid import tax_id_digits

MAX_GRAM = 3


def search_entities(dimension: DataFrame, term: str) -> DataFrame:
    """Dimension rows whose legal name or tax id contains ``term`` (wildcards kept)."""
    if term == "":
        return dimension
    pattern = contains_pattern(F.lit(term))
    return dimension.filter(matches_term(F.col("legal_name"), pattern)
                            | matches_term(F.col("tax_id"), pattern))


def check_paging(page: int, limit: int) -> None:
    if page < 1 or limit < 1:
        raise ValueError(f"page and limit must be at least 1, got page={page} limit={limit}")


def paginate_entities(dimension: DataFrame, term: str = "", page: int = 1,
                      limit: int = 10) -> DataFrame:
    """One page of the search result ordered by ``entity_id``, with 1-based positions.

    ``offset`` + ``limit`` after the sort plans as a bounded top-k, so only
    ``page * limit`` rows per task travel to the final merge.
    """
    check_paging(page, limit)
    first = (page - 1) * limit
    rows = search_entities(dimension, term).orderBy("entity_id").offset(first).limit(limit)
    position = F.row_number().over(Window.orderBy("entity_id")) + F.lit(first)
    return rows.select(position.cast("bigint").alias("position"), *dimension.columns)


def page_meta(dimension: DataFrame, term: str = "", page: int = 1, limit: int = 10) -> DataFrame:
    """``page, limit, total, total_pages`` for a search."""
    check_paging(page, limit)
    total = search_entities(dimension, term).agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        F.lit(page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("limit"),
        F.col("total").cast("bigint"),
        F.expr(f"(total + {limit} - 1) div {limit}").cast("bigint").alias("total_pages"),
    )


def _grams_of_size(text, size: int):
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.substring(text, start, F.lit(size)))


def _grams(text):
    """Distinct 1- to 3-grams of ``text`` plus the empty gram."""
    per_size = [_grams_of_size(text, size) for size in range(1, MAX_GRAM + 1)]
    return F.array_distinct(F.filter(F.flatten(F.array(F.array(F.lit("")), *per_size)),
                                     lambda g: F.length(g) <= MAX_GRAM))


def gram_index(dimension: DataFrame) -> DataFrame:
    """``(gram, entity_id)`` for every n-gram of the lower-cased name and tax id."""
    texts = F.concat_ws("\u0000", F.lower(F.coalesce("legal_name", F.lit(""))),
                        F.lower(F.coalesce("tax_id", F.lit(""))))
    return dimension.select("entity_id", F.explode(_grams(texts)).alias("gram")).distinct()


def probe_gram(term):
    """A literal n-gram every match of ``term`` contains ('' when the term has none)."""
    fragments = F.filter(F.split(F.lower(term), "[%_]"), lambda f: F.length(f) > 0)
    longest = F.aggregate(fragments, F.lit(""),
                          lambda acc, f: F.when(F.length(f) > F.length(acc), f).otherwise(acc))
    return F.substring(longest, 1, MAX_GRAM)


def term_matches(terms: DataFrame, dimension: DataFrame) -> DataFrame:
    """``(term, <dimension columns>)`` for every distinct term and operator it matches.

    ``terms`` has one column ``term`` (distinct, non-null).  Non-empty terms go
    through the n-gram candidate join and a ``LIKE`` check; the empty term
    matches every operator, so its rows are the dimension itself.
    """
    probes = terms.filter(F.col("term") != "").withColumn("gram", probe_gram(F.col("term")))
    candidates = probes.join(gram_index(dimension), "gram").select("term", "entity_id").distinct()
    pattern = contains_pattern(F.col("term"))
    verified = candidates.join(dimension, "entity_id").filter(
        matches_term(F.col("legal_name"), pattern) | matches_term(F.col("tax_id"), pattern))
    return verified.unionByName(dimension.withColumn("term", F.lit("")))


def lookup_index(dimension: DataFrame) -> DataFrame:
    """``ident`` → the dimension row with the smallest ``entity_id`` matching it.

    An operator matches an identifier by its key or by its tax id's digits;
    both are unpivoted into one key column so the lookup is an equi-join, and
    the dimension is worked out once.
    """
    key, digits = F.col("entity_id"), tax_id_digits(F.col("tax_id"))
    both = dimension.withColumn("ident", F.explode(F.when(digits != "", F.array(key, digits)).otherwise(F.array(key))))
    best = F.min(F.struct(*[F.col(c) for c in dimension.columns])).alias("best")
    return both.groupBy("ident").agg(best) \
        .select("ident", *[F.col(f"best.{c}").alias(c) for c in dimension.columns])


def clean_ident(ident):
    """The identifier with every ``.``, ``/`` and ``-`` removed (blanks stay)."""
    return F.regexp_replace(ident, "[./-]", "")

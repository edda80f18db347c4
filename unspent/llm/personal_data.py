"""Detect and mask personal data (PII) using only Spark's built-in functions.

Regular expressions detect the *protected entities*: email addresses, IP addresses, card numbers and phone numbers.
Masking them is not enough if quasi-identifiers remain, such as a name that always co-occurs with one address. Corpus
statistics are therefore used to measure the fraction of an entity's information content that each term discloses:

    disclosure(term, entity) = PMI(term; entity) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

This is 0 for an unrelated term and 1 for a term that occurs only with the entity. In the texts that mention the entity,
terms above one threshold are generalised to their class, and terms above a second are removed.

One or two texts are not enough to distinguish an owner's name from any other rare word. In that case, p(entity | term)
is smoothed, and each text is weighted by the term's proximity to the mention.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    flatten,
    floor,
    forall,
    format_string,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from unspent.llm.joins import (
    broadcast_if_small,
    prepare_skew_join,
    materialize_small,
    text_key,
    with_lookup_column,
)
from unspent.sources.scratch import materialize

# Protected entity patterns, in tie-breaking order. The possessive quantifiers and look-behinds do not affect the
# matches, but keep the search linear and avoid stack overflows on very long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Skip the regex search for a kind if the text lacks its required character.
REQUIRED_CHARACTERS = {"email": "@", "phone": "+"}
TERM = r"[\p{L}\p{M}\p{N}]+"
GENERALISED, REMOVED = "generalised", "removed"
KINDS = (*PATTERNS, GENERALISED, REMOVED)
# A term's proximity to a mention is exp(-(distance / reach)^2), in characters. Names and numbers are linked to an
# entity across a clause, other words only when adjacent to it. Beyond `HORIZON`, proximity is below 1e-10.
NAME_REACH, WORD_REACH = 40, 2
HORIZON = 5 * NAME_REACH


def sanitize(
    documents: DataFrame,
    generalise_at: float = 0.8,
    remove_at: float = 0.95,
    min_texts: int = 3,
) -> DataFrame:
    """Add a `spans` column (`kind`, `start`, `end`) and a `sanitized_text` column with those spans masked.

    Spans use code point offsets, are end-exclusive, and are sorted by start and then by `KINDS`. An entity is replaced
    by its kind, such as `[EMAIL]`, and a generalised term by `[NAME]`, `[NUMBER]` or `[TERM]`. Spans may overlap, in
    which case their union is masked. Every entity is scored. A term that co-occurs with it in at least `min_texts`
    distinct texts counts regardless of position. Other terms are weighted by their proximity to the mentions.

    Null texts and texts without an entity get no spans and are left unchanged. Texts are searched in full regardless
    of length. Ids are ignored, and duplicate rows get the same result.
    """
    term_spans = _find_quasi_identifier_spans(
        documents.select("text"), generalise_at, remove_at, min_texts
    )
    annotated = with_lookup_column(
        documents, text_key(), broadcast_if_small(term_spans, size("spans"))
    )
    sorted_spans = sort_array(
        concat(_extract_entities(col("text")), coalesce("spans", F.array()))
    )
    annotated = annotated.withColumn("spans", _let(sorted_spans, _drop_covered_terms))
    masked_text = when(
        size("spans") > 0, _mask_spans(col("text"), col("spans"))
    ).otherwise(col("text"))
    output_spans = transform(
        "spans",
        lambda span: struct(
            _span_kind(span).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return annotated.withColumn("sanitized_text", masked_text).withColumn(
        "spans", output_spans
    )


def compute_document_frequencies(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the texts that contain each `term`, as `with_term`.

    `terms` is a materialized table whose `term` column is the `xxhash64` of a lowercased word. Aggregating before the
    join means that a task shuffles each word only once. If `terms` is small enough to broadcast, Spark pushes the join
    below the aggregation automatically.
    """
    words = texts.select(
        explode(array_distinct(regexp_extract_all(lower("text"), lit(TERM), 0)))
    )
    counts = (
        words.select(xxhash64("col").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    return counts.join(broadcast_if_small(terms), "term", "left_semi")


def _find_quasi_identifier_spans(
    texts: DataFrame, generalise_at: float, remove_at: float, min_texts: int
) -> DataFrame:
    """Return `key` and `spans` for texts whose terms disclose one of their entities. A span's `value` is its class."""
    keyed_texts = texts.withColumn("key", text_key())
    mentions = _aggregate_mentions(keyed_texts)
    pii_texts = keyed_texts.join(
        broadcast_if_small(mentions.select("key")), "key", "left_semi"
    ).dropDuplicates(["key"])
    term_spans = pii_texts.select(
        "key", explode(_find_match_spans(col("text"), TERM, GENERALISED)).alias("span")
    )
    by_term = term_spans.groupBy("key", xxhash64(lower("span.value")).alias("term"))
    classified_span = col("span").withField("value", _classify_term(col("span.value")))
    occurrences = materialize(
        by_term.agg(collect_list(classified_span).alias("spans")), "term-occurrences"
    )

    context_terms = materialize(
        _find_context_terms(occurrences, mentions), "close-terms"
    )
    frequent_terms = (
        occurrences.groupBy("term")
        .count()
        .filter(col("count") >= min_texts)
        .select("term")
    )
    terms = materialize_small(
        frequent_terms.union(context_terms.select("term")).distinct(), "scored-terms"
    )
    frequencies = materialize_small(
        compute_document_frequencies(texts, terms), "term-frequencies"
    )
    information_content = log(lit(texts.count()) / col("with_entity"))

    def score_disclosure(joint_count: Column) -> Column:
        return 1 + try_divide(log(joint_count / col("with_term")), information_content)

    # A common term cannot disclose a rare entity even if it appears with every mention, so prune those pairs early.
    frequent_mentions = mentions.filter(col("texts") >= min_texts).drop(
        "texts", "places"
    )
    pairs = occurrences.join(frequencies, "term").join(frequent_mentions, "key")
    pairs = materialize(
        pairs.filter(score_disclosure(col("with_entity")) >= generalise_at),
        "term-pairs",
    )
    pair_scores = pairs.groupBy("company", "term", "with_entity", "with_term").agg(
        count("*").alias("texts"), score_disclosure(F.sum("copies")).alias("disclosure")
    )
    risky_pairs = pair_scores.filter(
        (col("texts") >= min_texts) & (col("disclosure") >= generalise_at)
    )
    risky_pairs = risky_pairs.select("company", "term", "disclosure")
    matches = pairs.join(risky_pairs, ["company", "term"]).select(
        "key", "spans", "disclosure"
    )

    # Smooth by adding one occurrence of the term without the entity. This never exceeds the unsmoothed estimate.
    pair_weights = context_terms.groupBy("company", "term", "with_entity").agg(
        F.sum("weight").alias("weight")
    )
    smoothed = score_disclosure(
        col("weight") * col("with_term") / (col("with_term") + 1)
    ).alias("disclosure")
    context_scores = pair_weights.join(frequencies, "term").select(
        "company", "term", smoothed
    )
    context_scores = broadcast_if_small(
        materialize_small(
            context_scores.filter(col("disclosure") >= generalise_at),
            "close-disclosures",
        )
    )
    context_matches = context_terms.join(context_scores, ["company", "term"]).join(
        occurrences, ["key", "term"]
    )
    matches = matches.union(context_matches.select(*matches.columns)).select(
        "key", explode("spans").alias("span"), "disclosure"
    )
    kind = when(F.max("disclosure") >= remove_at, KINDS.index(REMOVED)).otherwise(
        KINDS.index(GENERALISED)
    )
    labelled_spans = matches.groupBy("key", "span").agg(kind.alias("kind"))
    spans = collect_list(col("span").withField("kind", col("kind"))).alias("spans")
    return materialize_small(
        labelled_spans.groupBy("key").agg(spans), "revealing-spans"
    )


def _aggregate_mentions(keyed_texts: DataFrame) -> DataFrame:
    """Aggregate mentions by text and entity group.

    `places` holds the mention offsets, `copies` counts the rows with that text, and `texts` counts the distinct texts
    that mention the entity. Entities that occur in exactly the same texts have the same statistics and form one group
    (`company`), so that a long list of addresses is not paired with every term once per address.
    """
    span = col("span")
    spans = keyed_texts.select(
        "key", explode(_extract_entities(col("text"))).alias("span")
    )
    by_position = spans.groupBy(
        xxhash64(span.kind, _normalise_entity(span)).alias("entity"),
        "key",
        "span.start",
        "span.end",
    )
    mentions = by_position.count().groupBy("entity", "key")
    mentions = mentions.agg(
        F.max("count").alias("copies"),
        collect_list(struct("start", "end")).alias("places"),
    )
    mentions = materialize_small(
        mentions.select("key", "entity", "copies", "places"), "mentions"
    )
    entity_stats = mentions.groupBy("entity").agg(
        count("*").alias("texts"),
        F.sum("copies").alias("with_entity"),
        bit_xor(xxhash64("key")).alias("company"),
    )
    entity_groups = mentions.join(prepare_skew_join(entity_stats, "entity"), "entity")
    entity_groups = entity_groups.groupBy(
        "key", "copies", "company", "with_entity", "texts"
    )
    return materialize_small(
        entity_groups.agg(flatten(collect_list("places")).alias("places")),
        "company-mentions",
    )


def _find_context_terms(occurrences: DataFrame, mentions: DataFrame) -> DataFrame:
    """Find the terms near each text's mentions. `weight` is a term's maximum proximity times the text's copy count."""
    span, mention = col("span"), col("place")

    def explode_blocks(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / HORIZON), floor(end / HORIZON)))

    term_spans = occurrences.select("key", "term", explode("spans").alias("span"))
    mention_spans = mentions.select(
        "key", "copies", "company", "with_entity", explode("places").alias("place")
    )
    mention_spans = mention_spans.withColumn(
        "block", explode_blocks(mention.start - HORIZON, mention.end + HORIZON)
    )
    candidates = term_spans.withColumn(
        "block", explode_blocks(span.start, span.end)
    ).join(mention_spans, ["key", "block"])
    distance = greatest(span.start - mention.end, mention.start - span.end, lit(0))
    proximity = exp(
        -(
            (distance / when(span.value == "term", WORD_REACH).otherwise(NAME_REACH))
            ** 2
        )
    )
    by_term = candidates.filter(distance <= HORIZON).groupBy(
        "key", "company", "with_entity", "term"
    )
    return by_term.agg(F.max(proximity * col("copies")).alias("weight"))


def _extract_entities(text: Column) -> Column:
    """Return the spans of all protected entities, each with its `value` and its `kind` as an index into `KINDS`."""
    validators = {
        "ip": _has_valid_octets,
        "card": _is_card_number,
        "phone": lambda v: length(_extract_digits(v)).between(10, 15),
    }

    def extract_kind(kind: str) -> Column:
        search_text = when(
            text.contains(REQUIRED_CHARACTERS.get(kind, "")), text
        ).otherwise("")
        return _find_match_spans(
            search_text, PATTERNS[kind], kind, validators.get(kind)
        )

    return concat(*map(extract_kind, PATTERNS))


def _find_match_spans(
    text: Column,
    pattern: str,
    kind: str,
    is_valid: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of valid regex matches. End offsets are the cumulative sum of gap and match lengths."""
    is_valid = is_valid or isnotnull

    def build_span(value: Column, end: Column) -> Column:
        start = (end - length(value)).alias("start")
        return struct(
            start,
            lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)), add
        )
        valid_spans = F.filter(
            zip_with(matches, ends, build_span), lambda span: is_valid(span.value)
        )
        return when(exists(matches, is_valid), valid_spans).otherwise(F.array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(character: Column, index: Column) -> Column:
        digit = character.cast("int") * (index % 2 + 1)
        return when(digit > 9, digit - 9).otherwise(digit)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term),
        lit(0),
        add,
    )
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _span_kind(span: Column) -> Column:
    return lit(list(KINDS))[span.kind]


def _normalise_entity(span: Column) -> Column:
    """Normalise an entity's value: digits only for card and phone numbers, lowercase otherwise."""
    return when(
        _span_kind(span).isin("card", "phone"), _extract_digits(span.value)
    ).otherwise(lower(span.value))


def _classify_term(term: Column) -> Column:
    return (
        when(term.rlike(r"\p{N}"), "number")
        .when(term.rlike(r"^\p{Lu}"), "name")
        .otherwise("term")
    )


def _replacement(span: Column) -> Column:
    label = when(_span_kind(span) == GENERALISED, span.value).otherwise(
        _span_kind(span)
    )
    return when(_span_kind(span) == REMOVED, "").otherwise(
        format_string("[%s]", upper(label))
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each of the sorted spans, followed by the overall maximum."""
    return _prefix_scan(array_prepend(spans.end, 0), greatest)


def _drop_covered_terms(spans: Column) -> Column:
    """Drop term spans that are fully contained in an entity span."""
    return _let(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans,
            lambda span, i: (span.kind < len(PATTERNS)) | (span.end > max_ends[i]),
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted `spans` in `text`. The text is sliced as UTF-32, so looking up an offset needs no scan."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            chunk = substring(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            return decode(
                concat(lit("\N{BYTE ORDER MARK}".encode("utf-32-be")), chunk), "UTF-32"
            )

        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span.end > max_ends[i],
                concat(slice_text(max_ends[i], span.start), _replacement(span)),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return _let(
        encode(text, "UTF-32"),
        lambda utf32: _let(
            _running_max_end(spans), lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under `combine`, doubling the stride at each step."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, apply_step
        )

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` only once, no matter how often `body` references it inside its lambdas."""
    return transform(F.array(value), body)[0]

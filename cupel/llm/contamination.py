"""Detect benchmark contamination in training documents using a positional inverted index.

The index holds one posting for every word of every document. A benchmark phrase is looked up by its
rarest words: subtracting a word's offset in the phrase from each of its postings gives candidate start
positions. The candidates are intersected across posting lists, then verified against the document's
words. This avoids joining the postings of common words.

Uses only built-in Spark expressions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cupel.llm.frames import (
    ROW_GROUP_BYTES,
    annotate,
    join_materialized,
    materialize,
    text_or_empty,
    workspace,
)
from cupel.operators.joins import lookup_join
from cupel.operators.reuse import with_computed
from cupel.storage.folders import Folder

# Matches ASCII alphanumerics and all non-ASCII characters. Java matches a character list faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


class PositionalIndex:
    """A reusable inverted index of ``(term, doc_key, position)`` postings, stored as Parquet.

    Each file indexes a subset of the documents, so building the index needs no shuffle and avoids term skew.
    Terms and documents are keyed by 64-bit hashes; a collision can only add a candidate that fails verification.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(
            "term long, doc_key long, position int"
        ).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str, sort: bool = True) -> "PositionalIndex":
        """Index every word of ``docs`` and write the postings to a new folder.

        Sorting produces smaller files but uses all the memory available to a task. It does not affect results.
        """
        keyed_docs = with_computed(
            docs.select("doc_id", "text"), doc_key=_doc_key(), words=_extract_words()
        )
        words = keyed_docs.select(
            "doc_key", posexplode("words").alias("position", "word")
        )
        postings = words.select(xxhash64("word").alias("term"), "doc_key", "position")
        if sort:
            postings = postings.sortWithinPartitions("term")
        postings.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        return cls(docs.sparkSession, path)

    def candidates(
        self, phrases: DataFrame, slop: int, probe_terms: int, work_dir: Folder
    ) -> DataFrame:
        """Return ``(phrase_id, doc_key, start)`` where a phrase's rarest words match within ``slop`` positions."""
        probes = self._rarest_terms(phrases, probe_terms, work_dir)
        hits = join_materialized(self.postings, probes, "term").select(
            "rank",
            "phrase_id",
            "doc_key",
            (col("position") - col("offset")).alias("start"),
        )
        hits = materialize(hits, work_dir)
        candidates = hits.filter(col("rank") == 0).drop("rank").distinct()
        for rank in range(1, probe_terms):
            probe_hits = hits.filter(col("rank") == rank).select(
                "phrase_id", "doc_key", col("start").alias("near")
            )
            expanded = candidates.withColumn(
                "near", explode(sequence(col("start") - slop, col("start") + slop))
            )
            candidates = (
                expanded.join(probe_hits.distinct(), probe_hits.columns, "left_semi")
                .drop("near")
                .distinct()
            )
        return candidates

    def _rarest_terms(
        self, phrases: DataFrame, num_terms: int, work_dir: Folder
    ) -> DataFrame:
        """Return each phrase's rarest terms as ``(phrase_id, rank, term, offset)``. Skip phrases with unindexed words."""
        words = phrases.select(
            "phrase_id", posexplode(split("phrase", " ")).alias("offset", "word")
        )
        terms = words.select("phrase_id", "offset", xxhash64("word").alias("term"))
        query_terms = materialize(terms.select("term").distinct(), work_dir)
        frequencies = (
            join_materialized(
                self.postings.select("term"), query_terms, "term", "left_semi"
            )
            .groupBy("term")
            .count()
        )
        entry = struct(coalesce("count", lit(0)).alias("frequency"), "offset", "term")
        ranked = lookup_join(terms, frequencies, "term", "left").groupBy("phrase_id")
        ranked = ranked.agg(sort_array(collect_list(entry)).alias("terms")).filter(
            col("terms")[0].frequency > 0
        )
        # Pad short phrases with their rarest term, which adds no constraint on the candidates.
        rarest = array(
            *(
                coalesce(get("terms", rank), col("terms")[0])
                for rank in range(num_terms)
            )
        )
        probes = ranked.select("phrase_id", posexplode(rarest).alias("rank", "probe"))
        return materialize(
            probes.select("phrase_id", "rank", "probe.term", "probe.offset"), work_dir
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    index: PositionalIndex | None = None,
    window: int = 13,
    min_hit_percent: int = 5,
    slop: int = 2,
    probe_terms: int = 2,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are matches of ``WORD_PATTERN``, with ASCII letters lowercased. An item's phrases are its n-grams of
    ``window`` words, or all its words if it has fewer. If no ``index`` of ``docs`` is given, a temporary one is built.
    ``probe_terms`` is the number of posting lists intersected per phrase; it only affects performance.

    - ``matches`` has one entry per matched phrase: the ``phrase``, its ``item_ids``, and the word positions of
      exact matches (``starts``) and inexact matches (``near_starts``). In an inexact match, every word is within
      ``slop`` of its expected position, relative to the phrase's rarest word.
    - ``n_words`` is the word count, and ``n_hit`` is the number of words covered by exact matches.
    - ``item_ids`` lists the items with an exact match, sorted as strings.
    - ``contaminated`` is true if ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    Null or empty text on either side has no words and matches nothing. An item with a null id counts towards
    ``n_hit`` but is not listed. Duplicate items count once. Every row of ``docs`` is returned, regardless of its id.
    """
    if min(window, probe_terms) < 1 or slop < 0:
        raise ValueError(
            "window and probe_terms must be positive, and slop must not be negative"
        )
    with workspace(docs.sparkSession) as work_dir:
        index = index or PositionalIndex.build(docs, str(work_dir / "index"))
        phrases = materialize(
            _extract_phrases(benchmark, window).withColumn(
                "phrase_id", monotonically_increasing_id()
            ),
            work_dir,
        )
        starts = index.candidates(phrases, slop, probe_terms, work_dir).groupBy(
            "doc_key", "phrase_id"
        )
        starts = starts.agg(sort_array(collect_list("start")).alias("starts"))
        per_document = join_materialized(starts, phrases, "phrase_id").groupBy(
            "doc_key"
        )
        entries = sort_array(collect_list(struct("phrase", "item_ids", "starts")))
        candidates = materialize(per_document.agg(entries.alias("candidates")))

    def add_columns(df: DataFrame) -> DataFrame:
        df = join_materialized(
            df.withColumn("doc_key", _doc_key()), candidates, "doc_key", "left"
        )
        df = with_computed(
            df, words=when(col("candidates").isNotNull(), _extract_words())
        )
        df = with_computed(
            df,
            matches=_verify_candidates(
                coalesce("candidates", array()), col("words"), slop
            ),
        )
        exact_matches = F.filter("matches", lambda match: size(match.starts) > 0)
        df = with_computed(
            df,
            n_words=regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long"),
            n_hit=size(
                array_distinct(
                    flatten(transform(exact_matches, _get_covered_positions))
                )
            ).cast("long"),
            item_ids=sort_array(array_distinct(flatten(exact_matches.item_ids))),
        )
        is_contaminated = (col("n_hit") > 0) & (
            100 * col("n_hit") >= min_hit_percent * col("n_words")
        )
        return df.withColumn("contaminated", is_contaminated).drop(
            "doc_key", "candidates", "words"
        )

    return annotate(docs, add_columns)


def _doc_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), "text")


def _extract_words() -> Column:
    return regexp_extract_all(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram as a space-separated ``phrase``, with the ``item_ids`` that contain it."""
    items = with_computed(
        benchmark.select("item_id", "text"), words=_extract_words()
    ).filter(size("words") > 0)
    start_positions = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        items.withColumn("first", explode(start_positions))
        .groupBy(concat_ws(" ", F.slice("words", col("first"), window)).alias("phrase"))
        .agg(sort_array(collect_set(col("item_id").cast("string"))).alias("item_ids"))
    )


def _verify_candidates(candidates: Column, words: Column, slop: int) -> Column:
    """Classify each candidate's start positions as exact or near matches, and drop false positives."""

    def matches_at(terms: Column, start: Column, tolerance: int) -> Column:
        def is_near(term: Column, offset: Column) -> Column:
            nearby_words = array(
                *(
                    get(words, start + offset + shift)
                    for shift in range(-tolerance, tolerance + 1)
                )
            )
            return coalesce(array_contains(nearby_words, term), lit(False))

        return array_min(transform(terms, is_near))

    def build_match(candidate: Column, terms: Column) -> Column:
        return struct(
            candidate.phrase.alias("phrase"),
            candidate.item_ids.alias("item_ids"),
            F.filter(candidate.starts, lambda pos: matches_at(terms, pos, 0)).alias(
                "starts"
            ),
            F.filter(
                candidate.starts,
                lambda pos: ~matches_at(terms, pos, 0) & matches_at(terms, pos, slop),
            ).alias("near_starts"),
        )

    matches = zip_with(
        candidates,
        transform(candidates, lambda candidate: split(candidate.phrase, " ")),
        build_match,
    )
    return F.filter(
        matches, lambda match: size(match.starts) + size(match.near_starts) > 0
    )


def _get_covered_positions(match: Column) -> Column:
    """Return the word positions covered by the exact matches of one phrase."""
    last_offset = size(split(match.phrase, " ")) - 1
    return flatten(
        transform(match.starts, lambda start: sequence(start, start + last_offset))
    )

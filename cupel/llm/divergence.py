"""Quality rules that ask how far a document is from ordinary text in its language.

A document has two histograms: of its characters over a few classes, and of its words over a
language's most common words and "any other". Each is compared with the language's own by the
Jensen-Shannon distance, which runs from 0 for equal histograms to 1 for disjoint ones. Shouting and
symbol noise move the first. Lists, menus and keyword stuffing move the second.

Everything here is a built-in expression. Scoring needs no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from statistics import median

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    octet_length,
    percentile,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cupel.functions.base import let
from cupel.llm.frames import annotate, materialize, text_or_empty, workspace
from cupel.operators.reuse import with_computed

# In Java, white space is the space and the ASCII controls from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The character classes are white space, plain letters, the three rarer ones, and everything else.
_WHITESPACE_CONTROL_CHARS = "\t\n\v\f\r"
_LOWER_OR_UNCASED_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_MINOR_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\x22\x2D")
_CHAR_CLASS_IDS = range(len(_MINOR_CHAR_CLASSES) + 3)


@dataclass(frozen=True)
class LanguageProfile:
    """Ordinary text in one language: its shares of the character classes, and of its most common words."""

    lang: str
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """When a document is rejected.

    The base rules reject one with under ``min_words`` words, or with over ``max_repeat_percent`` of them in
    repeated five-word windows. A short text has noisy histograms, so a distance counts only from a guard
    length on: ``guard_chars`` characters for the classes, ``guard_words`` words for the common words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.35
    max_word_distance: float = 0.29
    guard_chars: int = 300
    guard_words: int = 120


def fit_profiles(
    docs: DataFrame,
    common_words: int = 16,
    max_word_length: int = 6,
    min_documents: int = 10,
    max_languages: int = 256,
    panels: int = 7,
) -> list[LanguageProfile]:
    """A profile for each ``lang`` of ``docs``, from all of its documents, in one pass over them.

    The documents are dealt into ``panels`` so that copies and near copies stay together, and each share of a
    profile is the median over the panels. A group of copies thus has one vote, even if it is most of a language.

    Within a panel, class shares are medians over the documents, so junk among them barely counts. The common
    words are the most frequent ones of up to ``max_word_length`` letters. Only the ``max_languages`` largest
    languages with ``min_documents`` texts or more get a profile, which bounds what is collected. A null
    ``lang`` gets none. Ties go to the language or the word that sorts first.
    """
    with workspace(docs.sparkSession) as work:
        tallies = materialize(
            _count_words_and_classes(docs, max_word_length, panels), work
        )
        languages = _compute_class_medians(tallies).filter(
            col("documents") >= min_documents
        )
        languages = languages.orderBy(desc("documents"), "lang").take(max_languages)
        profiled = tallies.filter(col("lang").isin([row.lang for row in languages]))
        words = _collect_top_words(profiled, common_words, panels)

    profiles = []
    for lang, _, panel_shares in languages:
        every_word, *common = sorted(
            (row for row in words if row.lang == lang), key=lambda row: row.rank
        )
        medians = list(map(median, zip(*panel_shares)))
        class_shares = [share / (sum(medians) or 1) for share in medians]
        medians = [
            median(
                row.uses.get(panel, 0) / uses for panel, uses in every_word.uses.items()
            )
            for row in common
        ]
        word_shares = [share / max(sum(medians), 1) for share in medians]
        profiles.append(
            LanguageProfile(
                lang, class_shares, [row.word for row in common], word_shares
            )
        )
    return profiles


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """``docs`` with their measures and the verdict ``kept``.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``SYMBOL`` characters.
    - ``n_dup_lines`` counts the lines that have a word and equal an earlier line.
    - ``n_repeat_words`` counts the words in five-word windows that the text has more than once.
    - ``base_failed`` says that a base rule of ``limits`` rejects the document.
    - ``nearest_lang``, ``class_distance`` and ``word_distance`` describe the profile with the least sum of
      the two distances, or of several the one whose name sorts first. So a wrong or null ``lang`` does no harm.

    A null or empty text has no words, fails the base rules and has null distances. Without profiles all
    distances are null and the base rules decide alone. Each row is judged by itself, on its whole text.
    """

    def add_columns(rows: DataFrame) -> DataFrame:
        words = col("words")
        n_words = col("n_words")
        nearest = col("nearest")
        lines = F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        rows = _with_words_and_classes(rows)
        rows = with_computed(rows, windows=_hash_windows(words, REPEAT_WINDOW))
        rows = with_computed(rows, ordered=_sort_window_hashes(col("windows")))
        rows = with_computed(
            rows,
            n_words=size(words).cast("long"),
            word_chars=(length(text_or_empty()) - col("classes")[0]).cast("long"),
            n_symbols=regexp_count("marks", lit(SYMBOL_PATTERN)).cast("long"),
            n_dup_lines=let(
                lines, lambda all_: size(all_) - size(array_distinct(all_))
            ).cast("long"),
            n_repeat_words=_count_repeated_words(col("windows"), col("ordered")).cast(
                "long"
            ),
        )
        rows = rows.drop("marks", "windows", "ordered")
        too_repetitive = (
            100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
        )
        rows = with_computed(
            rows,
            base_failed=(n_words < limits.min_words) | too_repetitive,
            nearest=when(
                n_words > 0, _find_nearest_profile(col("classes"), words, profiles)
            ),
        )
        odd_classes = (length("text") >= limits.guard_chars) & (
            nearest.classes > limits.max_class_distance
        )
        odd_words = (n_words >= limits.guard_words) & (
            nearest.words > limits.max_word_distance
        )
        verdict = {
            "kept": ~col("base_failed")
            & ~coalesce(odd_classes | odd_words, lit(False)),
            "nearest_lang": nearest.lang,
            "class_distance": nearest.classes,
            "word_distance": nearest.words,
        }
        return rows.withColumns(verdict).drop("words", "classes", "nearest")

    return annotate(docs, add_columns)


def jensen_shannon(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance, in base 2, between two arrays of shares that each add up to 1."""

    def part(share: Column, other: Column) -> Column:
        return when(share > 0, share * log2(2 * share / (share + other))).otherwise(0.0)

    return sqrt(
        greatest(
            _array_sum(zip_with(left, right, lambda p, q: part(p, q) + part(q, p))) / 2,
            lit(0.0),
        )
    )


def _with_words_and_classes(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``words`` of ``text``, its characters counted by ``classes``, and its ``marks``.

    Marks are what is neither a space nor a plain letter. They are few, so they can be searched many times.
    """
    text = text_or_empty()
    unspaced = col("unspaced")
    marks = col("marks")
    rows = with_computed(rows, unspaced=replace(text, lit(" ")))
    # Java tests for a to z much faster than for a Unicode category.
    rows = with_computed(
        rows,
        marks=_remove_chars(_remove_chars(unspaced, "a-z"), _LOWER_OR_UNCASED_LETTERS),
    )

    def classes(found: Column) -> Column:
        blanks = octet_length(text) - octet_length(unspaced) + found[0]
        letters = length(unspaced) - length(marks)
        others = length(marks) - _array_sum(found).cast("int")
        return concat(
            array(blanks, letters),
            F.slice(found, 2, len(_MINOR_CHAR_CLASSES)),
            array(others),
        )

    found = array(
        *(
            length(_remove_chars(marks, f"^{members}"))
            for members in (_WHITESPACE_CONTROL_CHARS, *_MINOR_CHAR_CLASSES)
        )
    )
    # Splitting at one plain character is much faster than finding the matches of ``WORD``.
    spaced = when(
        marks.rlike(f"[{_WHITESPACE_CONTROL_CHARS}&&[^\n]]"),
        regexp_replace(text, f"[{_WHITESPACE_CONTROL_CHARS}]", " "),
    )
    words = array_remove(
        split(spaced.otherwise(replace(text, lit("\n"), lit(" "))), " "), ""
    )
    return with_computed(rows, words=words, classes=let(found, classes)).drop(
        "unspaced"
    )


def _remove_chars(text: Column, members: str) -> Column:
    return regexp_replace(text, f"[{members}]+", "")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _count_words_and_classes(
    docs: DataFrame, max_word_length: int, panels: int
) -> DataFrame:
    """For each ``lang`` and ``panel``, the ``count`` of each ``word``, and of texts with a ``share`` of a ``class``.

    Words over ``max_word_length`` are counted together, as the empty word.
    """
    texts = docs.select("lang", "text").filter(col("lang").isNotNull())
    texts = _with_words_and_classes(texts).filter(size("words") > 0)
    # Near copies mostly agree on the least hash of their word pairs, and other texts rarely do.
    least_pair = coalesce(array_min(_hash_windows(col("words"), 2)), xxhash64("text"))
    # Rounding leaves a median a thousand distinct values to count, however many documents there are.
    shares = transform("classes", lambda count: F.round(count / length("text"), 3))
    texts = with_computed(texts, panel=pmod(least_pair, panels), shares=shares)
    # The first entries of a text have no word, and stand for its classes.
    slots = concat(
        array_repeat(lit(None).cast("string"), len(_CHAR_CLASS_IDS)), "words"
    )
    entries = texts.select(
        "lang", "panel", "shares", posexplode(slots).alias("at", "word")
    )
    word = col("word")
    return entries.groupBy(
        "lang",
        "panel",
        when(length(word) > max_word_length, "").otherwise(word).alias("word"),
        when(word.isNull(), col("at")).alias("class"),
        get("shares", "at").alias("share"),
    ).count()


def _compute_class_medians(tallies: DataFrame) -> DataFrame:
    """``lang, documents, panel_shares``: for each panel of a language, the median share of each class."""
    shares = [
        percentile(when(col("class") == at, col("share")), 0.5, col("count"))
        for at in _CHAR_CLASS_IDS
    ]
    documents = F.sum(when(col("class") == 0, col("count")))
    return (
        tallies.filter(col("word").isNull())
        .groupBy("lang", "panel")
        .agg(documents.alias("documents"), array(*shares).alias("shares"))
        .groupBy("lang")
        .agg(
            F.sum("documents").alias("documents"),
            collect_list("shares").alias("panel_shares"),
        )
    )


def _collect_top_words(tallies: DataFrame, common_words: int, panels: int) -> list[Row]:
    """``lang, word, uses, rank`` for each language's common words, after a null word that stands for all its words.

    ``uses`` maps each panel that has the word to its count. Words are ranked by the median count, then by the sum.
    """

    def leading(counts: DataFrame, *groups: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*groups).orderBy(desc("median"), desc("total"), "word")
        )
        return counts.withColumn("rank", rank).filter(col("rank") <= common_words + 1)

    word = col("word")
    counts = (
        tallies.filter(word.isNotNull())
        .withColumn("word", explode(array(lit(None), word)))
        .filter(word.isNull() | word.rlike(r"^[\p{L}\p{M}]+\z"))
        .groupBy("lang", "panel", "word")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang", "word")
        .agg(
            map_from_entries(collect_list(struct("panel", "count"))).alias("uses"),
            get(sort_array(collect_list("count"), asc=False), panels // 2).alias(
                "median"
            ),
            F.sum("count").alias("total"),
        )
    )
    # Words are ranked within parts of a language first, so that no task gets rows from every other.
    return leading(leading(counts, "lang", pmod(xxhash64(word), 16)), "lang").collect()


def _hash_windows(words: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words."""

    def windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, 1, greatest(size(hashes) - width + 1, lit(0)))
        return transform(
            firsts,
            lambda first, at: xxhash64(
                first, *(hashes[at + n] for n in range(1, width))
            ),
        )

    return let(transform(words, lambda word: xxhash64(word)), windows)


def _sort_window_hashes(windows: Column) -> Column:
    """One number per window, sorted so that equal windows are neighbours; none if all windows differ.

    A number is the hash rounded down to a multiple of the number of windows, plus the window's start.
    Plain integers sort many times faster than pairs.
    """

    def numbered(window: Column, start: Column) -> Column:
        return (
            call_function("div", shiftrightunsigned(window, 2), size(windows))
            * size(windows)
            + start
        )

    has_repeats = size(array_distinct(windows)) < size(windows)
    return sort_array(
        when(has_repeats, transform(windows, numbered)).otherwise(array())
    )


def _count_repeated_words(windows: Column, ordered: Column) -> Column:
    """The number of words that lie in a window which occurs twice or more."""

    def repeated(starts: Column) -> Column:
        def has_twin(start: Column, at: Column) -> Column:
            return get(windows, start).isin(
                *(get(windows, get(starts, at + step)) for step in (-1, 1))
            )

        return sort_array(F.filter(starts, has_twin))

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(REPEAT_WINDOW)),
        )
        return _array_sum(gains)

    starts = transform(ordered, lambda number: (number % size(windows)).cast("int"))
    return let(let(starts, repeated), covered)


def _find_nearest_profile(
    classes: Column, words: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    """``(lang, classes, words)``: the nearest profile and the two distances to it."""
    known = from_json(
        lit(json.dumps([asdict(profile) for profile in profiles])),
        "array<struct<lang string, class_shares array<double>, common_words array<string>, word_shares array<double>>>",
    )
    vocabulary = sorted({word for profile in profiles for word in profile.common_words})

    def with_rest(shares: Column) -> Column:
        return array_append(shares, greatest(1 - _array_sum(shares), lit(0.0)))

    def count_each(common: Column) -> Column:
        def entry(word: Column) -> Column:
            return struct(word, size(common) - size(array_remove(common, word)))

        return map_from_entries(transform(array_distinct(common), entry))

    def distances(profile: Column, uses: Column, class_shares: Column) -> Column:
        word_shares = transform(
            profile.common_words,
            lambda word: coalesce(uses[word], lit(0)) / size(words),
        )
        return struct(
            profile.lang.alias("lang"),
            jensen_shannon(class_shares, profile.class_shares).alias("classes"),
            jensen_shannon(
                let(word_shares, with_rest), with_rest(profile.word_shares)
            ).alias("words"),
        )

    def nearest(own: Column) -> Column:
        measured = transform(
            known, lambda profile: distances(profile, own.uses, own.class_shares)
        )
        ranked = transform(
            measured,
            lambda to: struct((to.classes + to.words).alias("sum"), to.alias("to")),
        )
        return array_min(ranked).to

    # Words are counted once for all profiles, so a further language does not cost another pass over them.
    uses = let(F.filter(words, lambda word: word.isin(vocabulary)), count_each)
    class_shares = let(
        _array_sum(classes),
        lambda total: transform(classes, lambda count: count / total),
    )
    return let(struct(uses.alias("uses"), class_shares.alias("class_shares")), nearest)

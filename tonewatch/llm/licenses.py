"""Detect the licence of each file in a tree, from its own notice or an inherited licence file.

Passages and licence templates are compared as sparse TF-IDF vectors by joining on their terms. Only
built-in expressions are used, so no Python runs on the executors.
"""

import re
from collections import Counter
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tonewatch.llm.frames import unique_column_name, stored
from tonewatch.llm.license_templates import ALL_RIGHTS_RESERVED, built_in_templates

MIN_SIMILARITY = 0.7
MAX_BROADCAST_TEMPLATE_BYTES = 8 * 2**20
# The SPDX value for a licence that could not be determined.
UNRECOGNISED = "NOASSERTION"

_DECIMALS = 6
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-._][^/]*)?$"
# Unlike "license_check.py", these filenames imply licence terms regardless of content.
_PLAIN_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.(txt|md|rst))?$"
# A paragraph ends at a blank line or a line containing only comment markers.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;%-]*\n"
_SENTENCE_BREAK = r"[\n.!?](?:(?<=\n)|\s)"
_TERM = r"\p{L}+|\d+(?:\.\d+)?"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Annotate each row of ``path`` and ``text`` with its effective licence.

    ``license`` is the licence declared in the file itself (see :func:`stated_licenses`). If there
    is none, it comes from the licence file in the nearest enclosing directory and ``inherited`` is
    true. ``license_path`` is the declaring file and ``similarity`` is its match score. All four are
    null if no licence is found. If a directory has several licence files, the best match is used,
    with ties broken by path. ``UNRECOGNISED`` is inherited like any other licence, so a directory
    with custom terms is never assigned its parent's licence.

    Null or empty texts declare no licence; all others are searched in full. Rows with a null path
    have no licence, and rows sharing a path count as one file. Empty input produces empty output.
    """
    declared = stored(
        stated_licenses(files, templates, min_similarity), "stated-licenses"
    )
    directory_licenses = stored(
        _nearest_license_files(files, declared), "directory-licenses"
    )

    path_col, declared_col, directory_col, inherited_col = (
        unique_column_name(files, name)
        for name in ("stating", "own", "directory", "passed")
    )
    file_licenses = declared.select("path", _license_match()).toDF(
        path_col, declared_col
    )
    effective_match = F.coalesce(declared_col, inherited_col)
    return (
        files.join(file_licenses, F.col("path") == F.col(path_col), "left")
        .join(
            directory_licenses.toDF(directory_col, inherited_col),
            _directory() == F.col(directory_col),
            "left",
        )
        .withColumns(
            {
                "license": effective_match["license"],
                "similarity": effective_match["similarity"],
                "license_path": effective_match["path"],
                "inherited": F.when(
                    effective_match.isNotNull(), F.col(declared_col).isNull()
                ),
            }
        )
        .drop(path_col, declared_col, directory_col, inherited_col)
    )


def stated_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``path``, ``license`` and ``similarity`` for files that declare their own licence.

    ``templates`` has ``license`` and ``text`` columns and defaults to the built-in templates. A
    passage is a sentence, paragraph or run of consecutive paragraphs anywhere in a file, or the
    full text of a licence file. A run is extended until it is at least as long as the longest
    template.

    The passage and template with the highest cosine similarity determine the licence, with ties
    broken by licence name. "All rights reserved" often precedes a licence grant, so it applies only
    if nothing else matches. A plain LICENSE or COPYING file with no match is ``UNRECOGNISED``, with
    similarity 0.

    Matching a single word of a longer template counts only in licence files. Otherwise, the German
    word "mit" would be detected as the MIT licence.
    """
    effective_templates = (
        built_in_templates(files.sparkSession) if templates is None else templates
    )
    index = _TemplateIndex(effective_templates)
    passages = stored(
        _candidate_passages(files, index, min_similarity), "license-passages"
    )
    # Deduplicate so that a header shared by many files is scored once. Every scoring step groups
    # by passage id, so repartitioning here avoids shuffling the passages again.
    distinct_passages = passages.drop("path").distinct().repartition("passage_id")
    similarities = index.cosines(distinct_passages, min_similarity)
    best_match = F.min_by(
        F.struct("license", "similarity"), F.struct(*_match_sort_keys(), "license")
    )
    matches = (
        similarities.groupBy("passage_id")
        .agg(best_match.alias("best"))
        .select("passage_id", "best.*")
    )
    has_license_text = F.col("path").rlike(_PLAIN_LICENSE_FILE) & (F.size("terms") > 0)
    return (
        passages.select("path", "passage_id", has_license_text.alias("holds_terms"))
        .join(stored(matches, "license-matches"), "passage_id", "left")
        .filter(F.col("license").isNotNull() | F.col("holds_terms"))
        .fillna({"license": UNRECOGNISED, "similarity": 0.0})
        .groupBy("path")
        .agg(_best_match().alias("best"))
        .select("best.*")
    )


class _TemplateIndex:
    """Inverted index of the templates' L2-normalised TF-IDF vectors.

    Terms used by fewer licences get higher weights. ``longest`` is the number of terms in the
    longest template.
    """

    def __init__(self, templates: DataFrame):
        templates = templates.select("license", "text").dropna().distinct()
        templates = templates.withColumn("terms", _terms("text"))
        self._n_licenses, n_bytes, self.longest = templates.agg(
            F.count_distinct("license"),
            F.sum(F.octet_length("text")),
            F.greatest(F.max(F.size("terms")), F.lit(1)),
        ).first()
        template_passages = _with_passage_id(
            templates.select("license", "terms").distinct()
        )
        term_counts = _term_counts(template_passages, "license")
        doc_freqs = term_counts.groupBy("term").agg(
            F.count_distinct("license").alias("n_using")
        )
        template_window = Window.partitionBy("license", "passage_id")
        unit_weight = self._weight() / F.sqrt(
            F.sum(self._weight() ** 2).over(template_window)
        )
        posting = F.struct("license", F.col("passage_id").alias("template_id"), "unit")
        postings = (
            term_counts.join(doc_freqs, "term")
            .withColumn("unit", unit_weight)
            .groupBy("term", "n_using")
        )
        postings = postings.agg(
            F.collect_list(posting).alias("entries"), F.max("unit").alias("peak")
        )
        postings = stored(postings, "license-terms")
        can_broadcast = (n_bytes or 0) <= MAX_BROADCAST_TEMPLATE_BYTES
        self._postings = F.broadcast(postings) if can_broadcast else postings
        self._vocabulary = postings.collect() if can_broadcast else []

    def may_hold(self, text: Column | str, least: float) -> Column:
        """Build a prefilter that is false only if ``text`` has no term needed to score ``least``."""
        if not self._vocabulary:
            return F.lit(True)
        word_patterns, number_patterns = [], []
        for prefix, terms in groupby(
            sorted(_prefilter_terms(self._vocabulary, least)), lambda t: t[0]
        ):
            suffixes = "|".join(re.escape(term[1:]) for term in terms)
            if prefix.isdigit():
                number_patterns.append(f"(?<={prefix})(?:{suffixes})")
            else:
                word_patterns.append(f"{prefix}(?:{suffixes})")
        # Matches start at the character before a word or at the first digit of a number, so a
        # single comparison rules out all terms at any position inside a word.
        term_pattern = "|".join(
            [f"(?:{'|'.join(word_patterns)})(?![a-z])", *number_patterns]
        )
        return F.concat(F.lit(" "), _normalise_text(text)).rlike(
            f"[^a-z](?:{term_pattern})"
        )

    def may_reach(self, terms: Column, least: float) -> Column:
        """Check whether a passage's similarity upper bound (``_ceiling``) reaches ``least``.

        This needs no shuffle. Each out-of-vocabulary term is counted once, which can only raise the
        bound. If the templates are too large to broadcast, all passages go on to :meth:`cosines`.
        """
        if not self._vocabulary:
            return F.lit(True)
        # Spark map lookups are linear scans, so put common terms first.
        vocab_terms, doc_freqs, _, max_weights = zip(
            *sorted(self._vocabulary, key=lambda row: -row.n_using)
        )
        # Plain literals allow constant folding. With arrays_zip, the map is rebuilt per lookup.
        term_stats = F.lit(
            [
                [float(freq), max_weight]
                for freq, max_weight in zip(doc_freqs, max_weights)
            ]
        )
        stats_by_term = F.map_from_arrays(F.lit([*vocab_terms]), term_stats)

        def compute_upper_bound(known_terms: Column) -> Column:
            def add_term(acc: Column, term: Column) -> Column:
                count = F.size(known_terms) - F.size(F.array_remove(known_terms, term))

                def update_sums(stats: Column) -> Column:
                    return _let(
                        self._weight(count, stats[0]),
                        lambda weight: F.array(
                            acc[0] + weight**2, acc[1] + weight * stats[1]
                        ),
                    )

                return _let(stats_by_term[term], update_sums)

            def finish(acc: Column) -> Column:
                n_unknown = F.size(F.array_except(terms, known_terms))
                squared_norm = (
                    acc[0] + n_unknown * self._weight(F.lit(1), F.lit(0)) ** 2
                )
                return _ceiling(acc[0], acc[1], F.sqrt(squared_norm))

            upper_bound = F.aggregate(
                F.array_distinct(known_terms), F.lit([0.0, 0.0]), add_term, finish
            )
            return F.when(F.size(known_terms) > 0, upper_bound).otherwise(0.0)

        return (
            _let(
                F.filter(terms, lambda term: term.isin(*vocab_terms)),
                compute_upper_bound,
            )
            >= least
        )

    def cosines(self, passages: DataFrame, least: float) -> DataFrame:
        """Return ``passage_id``, ``license`` and cosine ``similarity`` for scores >= ``least``."""
        passage_window = Window.partitionBy("passage_id")
        squared_weight = self._weight() ** 2
        norm = F.sqrt(F.sum(squared_weight).over(passage_window))
        known_squared_norm = F.sum(
            F.when(F.col("entries").isNotNull(), squared_weight)
        ).over(passage_window)
        max_dot_product = F.sum(self._weight() * F.col("peak")).over(passage_window)
        similarity = F.round(F.sum(F.col("own") * F.col("unit")), _DECIMALS).alias(
            "similarity"
        )
        is_single_word_match = (F.count("*") == 1) & (
            F.round(F.max("unit"), _DECIMALS) < 1
        )
        return (
            _term_counts(passages, "in_license_file")
            .join(self._postings, "term", "left")
            .withColumns(
                {
                    "own": self._weight() / norm,
                    "ceiling": _ceiling(known_squared_norm, max_dot_product, norm),
                }
            )
            .filter(F.col("ceiling") >= least)
            .select("passage_id", "in_license_file", "own", F.inline("entries"))
            .groupBy("passage_id", "in_license_file", "license", "template_id")
            .agg(similarity, is_single_word_match.alias("lone_word"))
            .filter(F.col("similarity") >= least)
            .filter(F.col("in_license_file") | ~F.col("lone_word"))
        )

    def _weight(
        self, count: Column | str = "count", doc_freq: Column | str = "n_using"
    ) -> Column:
        """Return sublinear TF times smoothed IDF. Out-of-vocabulary terms get the highest IDF."""
        doc_freq = F.coalesce(doc_freq, F.lit(0))
        return (1 + F.log(count)) * (1 + F.log((1 + self._n_licenses) / (1 + doc_freq)))


def _prefilter_terms(vocabulary: list[Row], least: float) -> list[str]:
    """Return terms such that any passage scoring ``least`` or more must contain one of them.

    The skipped terms have a combined norm below ``least`` in every template, which bounds the
    cosine similarity. Short terms tend to be frequent, so they are skipped first.
    """
    skipped_squares, required_terms = Counter(), []
    for row in sorted(
        vocabulary, key=lambda row: (len(row.term), -row.n_using, row.term)
    ):
        squares = {
            (license_id, bytes(template_id)): weight**2
            for license_id, template_id, weight in row.entries
        }
        if (
            max(skipped_squares[key] + squares[key] for key in squares) ** 0.5
            + 10**-_DECIMALS
            < least
        ):
            skipped_squares.update(squares)
        else:
            required_terms.append(row.term)
    return required_terms


def _ceiling(
    known_squared_norm: Column, max_dot_product: Column, norm: Column
) -> Column:
    """Return an upper bound on a passage's cosine similarity, with a margin for rounding.

    The passage's dot product with any template is bounded both by the norm of its in-vocabulary
    terms and by its dot product with the maximum weight of each term across all templates.
    """
    return F.least(F.sqrt(known_squared_norm), max_dot_product) / norm + 10**-_DECIMALS


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _candidate_passages(
    files: DataFrame, index: _TemplateIndex, least: float
) -> DataFrame:
    """Return ``path``, ``terms`` and passage id for candidate passages and whole licence files."""
    is_license_file = F.col("path").rlike(_LICENSE_FILE)
    terms = _terms("text").alias("terms")
    files = files.select("path", "text").dropna()
    sentences = F.filter(
        F.split("text", _SENTENCE_BREAK),
        lambda sentence: index.may_hold(sentence, least),
    )
    # Wrap each sentence in its own block so one pass yields both sentence and paragraph passages.
    sentence_blocks = F.transform(sentences, lambda sentence: F.array(_terms(sentence)))
    block = F.explode(
        F.concat(sentence_blocks, _paragraph_blocks(index.longest))
    ).alias("block")
    blocks = files.filter(index.may_hold("text", least)).select("path", block)
    passages = (
        _expand_passages(blocks, index.longest)
        .filter(
            _let(
                F.col("terms"),
                lambda passage_terms: index.may_reach(passage_terms, least),
            )
        )
        .union(files.filter(is_license_file).select("path", terms))
        .withColumn("in_license_file", is_license_file)
    )
    return _with_passage_id(passages, "in_license_file")


def _paragraph_blocks(max_template_len: int) -> Column:
    """Split ``text`` into blocks of tokenised paragraphs, with a stride of ``max_template_len``."""

    # A run spans at most ``max_template_len`` paragraphs. Overlapping blocks avoid copying a long
    # file once per paragraph.
    def split_into_blocks(paragraphs: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(paragraphs), F.lit(1)), F.lit(max_template_len)
        )
        return F.transform(
            starts, lambda start: F.slice(paragraphs, start, 2 * max_template_len)
        )

    paragraphs = F.transform(F.split("text", _PARAGRAPH_BREAK), _terms)
    return _let(
        F.filter(paragraphs, lambda terms: F.size(terms) > 0), split_into_blocks
    )


def _expand_passages(blocks: DataFrame, max_template_len: int) -> DataFrame:
    """Explode each ``block`` into one row of ``path`` and ``terms`` per run of paragraphs.

    Each run is extended one paragraph at a time until it has at least ``max_template_len`` terms,
    and every intermediate length is emitted.
    """

    def extend_run(acc: Column, paragraph: Column) -> Column:
        n_paragraphs, n_terms = acc[0], acc[1]
        extended = F.array(n_paragraphs + 1, n_terms + F.size(paragraph))
        return F.when(n_terms < max_template_len, extended).otherwise(acc)

    def explode_range(n: Column) -> Column:
        return F.explode(F.when(n > 0, F.sequence(F.lit(1), n)))

    run_length = F.aggregate(
        F.slice("block", "first", max_template_len), F.lit([0, 0]), extend_run
    )[0]
    return (
        blocks.withColumn(
            "first", explode_range(F.least(F.size("block"), F.lit(max_template_len)))
        )
        .select("path", F.slice("block", "first", run_length).alias("run"))
        .withColumn("n", explode_range(F.size("run")))
        .select("path", F.flatten(F.slice("run", 1, "n")).alias("terms"))
    )


def _with_passage_id(passages: DataFrame, *context: str) -> DataFrame:
    return passages.withColumn(
        "passage_id", F.unhex(F.sha1(F.concat_ws(" ", *context, "terms")))
    )


def _normalise_text(text: Column | str) -> Column:
    """Lowercase text, respell "licence" as "license" and strip ".0" so that 3.0 matches 3."""
    us_spelling = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_replace(us_spelling, r"\.0\b", "")


def _terms(text: Column | str) -> Column:
    return F.regexp_extract_all(_normalise_text(text), F.lit(_TERM), 0)


def _term_counts(passages: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``count`` of every ``term`` in each passage."""
    exploded = passages.select(
        *group_cols, "passage_id", F.explode("terms").alias("term")
    )
    return exploded.groupBy(*group_cols, "passage_id", "term").count()


def _license_match() -> Column:
    return F.struct("path", "license", "similarity")


def _match_sort_keys() -> list[Column]:
    return [
        F.col("license") == UNRECOGNISED,
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("similarity"),
    ]


def _best_match(*leading_sort_keys: Column) -> Column:
    return F.min_by(
        _license_match(),
        F.struct(*leading_sort_keys, *_match_sort_keys(), "path", "license"),
    )


def _directory() -> Column:
    """Return the directory of ``path`` with its trailing slash, or an empty string for the root."""
    filename = F.substring_index("path", "/", -1)
    return F.left("path", F.length("path") - F.length(filename))


def _nearest_license_files(files: DataFrame, declared: DataFrame) -> DataFrame:
    """Return the match of the nearest licence file in or above each directory of ``files``."""
    license_files = declared.filter(F.col("path").rlike(_LICENSE_FILE))
    by_directory = license_files.groupBy(_directory().alias("ancestor"))
    best_matches = by_directory.agg(_best_match().alias("best"))
    best_matches = stored(best_matches.select("ancestor", "best.*"), "license-files")

    def get_ancestor_path(depth: Column) -> Column:
        segments = F.slice(F.split("directory", "/"), 1, depth)
        return F.array_join(F.array_append(segments, ""), "/")

    depths = F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/")))
    directories = files.select(_directory().alias("directory")).distinct()
    ancestors = directories.withColumn(
        "ancestor", F.explode(F.transform(depths, get_ancestor_path))
    )
    nearest_match = _best_match(-F.length("ancestor")).alias("finding")
    return (
        ancestors.join(best_matches, "ancestor").groupBy("directory").agg(nearest_match)
    )

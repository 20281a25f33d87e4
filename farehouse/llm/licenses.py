"""License detection using the Dice coefficient over word bigrams, in native Spark expressions.

A license is usually a small part of its document, so templates are compared with passages: every
sequence of consecutive lines and sentences, from a single one to the whole text. Two size bounds
follow from ``2 * shared / (size + other size) >= threshold`` and prune without losing matches: a
document is split into passages only if it contains a fixed fraction of a template's bigrams, and a
passage is extended only while gaining all of a template's missing bigrams could produce a match.

The scan is a single projection with no shuffle, so large sources and duplicates cannot cause skew.
"""

import json
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import make_struct
from farehouse.llm.license_templates import LicenseTemplate, default_templates
from farehouse.llm.tasks import with_struct_fields
from farehouse.sources.literals import create_literal_df

# Templates are embedded in the query plan, which is sent to every task.
MAX_TEMPLATE_CHARS = 8_000_000

_TEMPLATES_TYPE = (
    "ARRAY<STRUCT<license: STRING, family: STRING, bigrams: ARRAY<STRING>>>"
)
_SCAN_STATE_SCHEMA = """
    last_word STRING,
    recent ARRAY<STRING>,
    runs ARRAY<STRUCT<size: INT, shared: ARRAY<INT>>>,
    matches ARRAY<STRUCT<
        template: INT, rivals: ARRAY<BOOLEAN>,
        dice: DOUBLE, shared: INT, license: STRING, family: STRING
    >>
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Add each text's primary ``license``, its ``family`` and ``dice`` score, and all ``licenses``.

    A passage matches the template with the highest Dice score, provided it reaches ``threshold``.
    Matching ignores case, punctuation, whitespace and the licence/license spelling. Passages start
    and end on line or sentence boundaries and may span any number of lines, sentences or
    paragraphs. If several licenses match, ``license`` is the one with the largest bigram overlap;
    ties are broken by highest score, then by last ID in sort order. Part of one license can
    resemble another, so a passage is excluded from ``licenses`` if it overlaps at least as much
    with a template that has a longer, higher-scoring match.

    Texts with no match, including null or empty texts, get nulls and an empty list. Each row is
    scanned independently and in full, and empty input returns an empty DataFrame. Templates with
    fewer than two words, or an empty template list, match nothing. Output columns overwrite
    existing columns of the same name.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must lie in (0, 1], not at {threshold}"
        )
    bounds = _SizeBounds(threshold)
    templates_col, vocabulary = _prepare_templates(
        docs, default_templates() if templates is None else templates
    )

    def find_candidates(bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            shared = F.array_intersect(template.bigrams, bigrams)
            return bounds.is_enough_of(shared, template.bigrams)

        return F.when(F.size(bigrams) > 0, F.filter(templates_col, is_candidate))

    def match_candidates(candidates: Column) -> Column:
        return F.when(
            F.size(candidates) > 0, _find_passage_matches(candidates, threshold)
        )

    known_bigrams = F.filter(
        _bigrams(F.col("text")), lambda bigram: bigram.isin(vocabulary)
    )
    matches = _evaluate_once(
        _evaluate_once(F.array_distinct(known_bigrams), find_candidates),
        match_candidates,
    )
    return with_struct_fields(
        docs,
        _evaluate_once(matches, _summarize_matches),
        ["license", "family", "dice", "licenses"],
    )


class _SizeBounds:
    """Size filter that checks whether two sets could reach a Dice ``threshold``."""

    def __init__(self, threshold: float):
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._share = exact_threshold / (2 - exact_threshold)

    def is_enough_of(self, subset: Column, full_set: Column) -> Column:
        """Check whether ``subset`` has enough bigrams to match ``full_set`` if all are shared."""
        subset_size, full_size = (
            F.size(bigrams).cast("bigint") for bigrams in (subset, full_set)
        )
        return (
            subset_size * self._share.denominator >= full_size * self._share.numerator
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it inside lambdas."""
    return F.transform(F.array(value), func)[0]


def _extract_words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _words_to_bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.slice(words, 1, count), F.slice(words, 2, count)
    return F.zip_with(
        *pairs, lambda word, next_word: F.concat(word, F.lit(" "), next_word)
    )


def _bigrams(text: Column) -> Column:
    return _evaluate_once(_extract_words(text), _words_to_bigrams)


def _bigram_set(text: Column) -> Column:
    return F.array_distinct(_bigrams(text))


def _find_passage_matches(candidates: Column, threshold: float) -> Column:
    """Match all runs of consecutive lines and sentences in a single pass over the text.

    The active ``runs`` all end at the current sentence, so each contains every bigram of the
    shorter runs before it. ``recent`` lists bigrams newest first, so a run's set is the first
    ``size`` entries and it only needs a count of those ``shared`` with each candidate. Runs of
    equal size are identical and get deduplicated, so template sizes bound the number of runs
    even for highly repetitive text.
    """

    def prune_runs(runs: Column) -> Column:
        def should_keep(run: Column, index: Column) -> Column:
            def dice_upper_bound(template: Column, overlap: Column) -> Column:
                template_size = F.size(template.bigrams)
                return _dice_coefficient(
                    template_size, run.size - overlap + template_size, template
                )

            can_match = (
                F.array_max(F.zip_with(candidates, run.shared, dice_upper_bound))
                >= threshold
            )
            return ~run.size.eqNullSafe(F.get(runs, index - 1).size) & can_match

        return F.filter(runs, should_keep)

    def process_sentence(state: Column, words: Column) -> Column:
        boundary_bigrams = F.array_compact(
            _words_to_bigrams(F.array(state.last_word, words[0]))
        )

        def update_state(sentence_bigrams: Column) -> Column:
            added_bigrams = F.array_union(sentence_bigrams, boundary_bigrams)

            def build_state(runs: Column) -> Column:
                max_run_size = F.zeroifnull(F.array_max(runs.size))
                new_matches = F.transform(
                    runs, lambda run: _best_match(run, candidates, threshold)
                )
                return make_struct(
                    last_word=F.element_at(words, -1),
                    recent=F.slice(
                        F.array_union(added_bigrams, state.recent), 1, max_run_size
                    ),
                    runs=runs,
                    matches=_drop_dominated_matches(
                        F.concat(state.matches, F.array_compact(new_matches))
                    ),
                )

            overlaps = F.transform(
                candidates,
                lambda template: F.size(_shared_bigrams(sentence_bigrams, template)),
            )
            sentence_run = F.array(
                make_struct(size=F.size(sentence_bigrams), shared=overlaps)
            )
            extended_runs = _evaluate_once(
                added_bigrams, lambda bigrams: _extend_runs(state, bigrams, candidates)
            )
            runs = F.when(
                F.size(state.runs) > 0, F.concat(sentence_run, extended_runs)
            ).otherwise(sentence_run)
            return _evaluate_once(_evaluate_once(runs, prune_runs), build_state)

        next_state = _evaluate_once(
            F.array_distinct(_words_to_bigrams(words)), update_state
        )
        return F.when(F.size(words) > 0, next_state).otherwise(state)

    return F.aggregate(
        F.split("text", r"[.!?]\s|\n"),
        F.from_json(
            F.lit('{"recent": [], "runs": [], "matches": []}'), _SCAN_STATE_SCHEMA
        ),
        lambda state, sentence: _evaluate_once(
            _extract_words(sentence), lambda words: process_sentence(state, words)
        ),
        lambda state: state.matches,
    )


def _extend_runs(state: Column, added_bigrams: Column, candidates: Column) -> Column:
    """Extend each active run in ``state`` with the ``added_bigrams`` it does not yet contain."""

    def find_positions(bigrams: Column) -> Column:
        return F.transform(
            bigrams, lambda bigram: F.array_position(state.recent, bigram)
        )

    def extend_run(run: Column, recent_positions: Column) -> Column:
        def add_unseen_count(count: Column, positions: Column) -> Column:
            return count + F.size(
                F.filter(positions, lambda pos: ~pos.between(1, run.size))
            )

        overlaps = F.zip_with(run.shared, recent_positions.shared, add_unseen_count)
        return make_struct(
            size=add_unseen_count(run.size, recent_positions.added), shared=overlaps
        )

    shared_positions = F.transform(
        candidates,
        lambda template: find_positions(_shared_bigrams(added_bigrams, template)),
    )
    return _evaluate_once(
        make_struct(added=find_positions(added_bigrams), shared=shared_positions),
        lambda recent_positions: F.transform(
            state.runs, lambda run: extend_run(run, recent_positions)
        ),
    )


def _shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.array_intersect(bigrams, template.bigrams)


def _dice_coefficient(overlap: Column, size: Column, template: Column) -> Column:
    return 2 * overlap / (size + F.size(template.bigrams))


def _best_match(run: Column, candidates: Column, threshold: float) -> Column:
    """Return a run's best match or null. ``rivals`` flags candidates with at least its overlap."""

    def score_template(template: Column, index: Column) -> Column:
        overlap = run.shared[index]
        template_fields = {
            "license": template.license,
            "family": template.family,
            "template": index,
        }
        return make_struct(
            dice=_dice_coefficient(overlap, run.size, template),
            shared=overlap,
            **template_fields,
        )

    def apply_threshold(best: Column) -> Column:
        rivals = F.transform(run.shared, lambda overlap: overlap >= best.shared)
        match_fields = {
            name: best[name] for name in ("dice", "shared", "license", "family")
        }
        return F.when(
            best.dice >= threshold,
            make_struct(template=best.template, rivals=rivals, **match_fields),
        )

    return _evaluate_once(
        F.array_max(F.transform(candidates, score_template)), apply_threshold
    )


def _drop_dominated_matches(matches: Column) -> Column:
    """Drop matches with no better score or overlap than one with the same template and rivals."""

    def filter_ranked(ranked: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            previous = F.get(ranked, index - 1)
            is_same_group = (match.template == previous.template) & (
                match.rivals == previous.rivals
            )
            return (index == 0) | ~is_same_group | (match.shared > previous.shared)

        return F.filter(ranked, should_keep)

    return _evaluate_once(F.sort_array(matches, asc=False), filter_ranked)


def _summarize_matches(matches: Column) -> Column:
    def is_independent(match: Column) -> Column:
        def supersedes_match(other: Column) -> Column:
            is_better = (other.shared > match.shared) & (other.dice > match.dice)
            return (
                is_better
                & match.rivals[other.template]
                & (other.license != match.license)
            )

        return ~F.exists(matches, supersedes_match)

    fields = ("shared", "dice", "license", "family")
    best = F.array_max(
        F.transform(
            matches,
            lambda match: F.struct(*(match[name].alias(name) for name in fields)),
        )
    )
    license_ids = F.filter(matches, is_independent).license
    licenses = F.coalesce(F.sort_array(F.array_distinct(license_ids)), F.array())
    return F.struct(
        *(best[name].alias(name) for name in fields), licenses.alias("licenses")
    )


def _prepare_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> tuple[Column, list[str]]:
    """Return a literal column of the templates with their bigrams, and the bigram vocabulary."""
    if sum(len(template.text or "") for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"one scan takes at most {MAX_TEMPLATE_CHARS} characters of templates"
        )
    records = [template._asdict() for template in templates]
    template_rows = (
        create_literal_df(
            docs.sparkSession, records, "license STRING, family STRING, text STRING"
        )
        .select("license", "family", _bigram_set(F.col("text")).alias("bigrams"))
        .filter(F.size("bigrams") > 0)
        .collect()
    )
    vocabulary = sorted(
        {bigram for template in template_rows for bigram in template.bigrams}
    )
    templates_json = json.dumps([template.asDict() for template in template_rows])
    return F.from_json(F.lit(templates_json), _TEMPLATES_TYPE), vocabulary

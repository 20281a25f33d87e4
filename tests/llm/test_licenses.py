import random
import re
import textwrap
from fractions import Fraction
from itertools import combinations

from farehouse.llm.license_templates import (
    LICENSE_TEXTS,
    LicenseTemplate,
    default_templates,
)
from farehouse.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_order,
    generate_text,
    make_ngrams,
)
from tests.support.plans import get_physical_plan


def test_each_template_matches_its_own_license(documents):
    templates = default_templates()
    results = collect_in_order(
        scan_licenses(documents([template.text for template in templates]))
    )
    expected = [(template.license, template.family, 1.0) for template in templates]
    assert [(row["license"], row["family"], row["dice"]) for row in results] == expected


def test_detects_embedded_licenses_without_false_positives(documents):
    # All of these files and notices are synthetic.
    paragraphs = (
        LICENSE_TEXTS["MIT"].replace("authors or", "Example Ltd or").split(": ")
    )
    comment = "\n#\n".join(
        textwrap.indent(textwrap.fill(paragraph, 60), "# ") for paragraph in paragraphs
    )
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    cases = [
        (
            f"# (c) Example Ltd. All rights reserved.\n#\n{comment}\n\n{generate_text(1, 900)}",
            "MIT",
        ),
        (
            f"{generate_text(2, 150_000)}\nRELEASED UNDER THE MIT LICENCE\n{generate_text(3, 50)}",
            "MIT",
        ),
        (
            "\n\n".join(
                [*(generate_text(n, 400) for n in range(1500)), LICENSE_TEXTS["ISC"]]
            ),
            "ISC",
        ),
        ("A photo. Licensed under CC BY-NC 4.0. Enjoy!", "CC-BY-NC-4.0"),
        ("She got her driving license under the old rules at MIT.", None),
        *[(text, None) for text in EDGE_CASE_TEXTS],
    ]
    texts, expected = zip(*cases)
    scanned_df = scan_licenses(
        documents(texts, clashing=["license", "dice"]).repartition(2)
    )
    results = collect_in_order(scanned_df)
    assert tuple(row["license"] for row in results) == expected
    assert (results[0]["licenses"], results[-1]["licenses"]) == (
        [all_rights_reserved, "MIT"],
        [],
    )
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_physical_plan(scanned_df)
    )


def test_pruned_search_matches_brute_force(documents):
    def get_bigrams(text):
        return set(make_ngrams(text.split(), 2))

    def find_best_match(text):
        text_bigrams, candidates = get_bigrams(text), []
        for name, _, template_text in templates:
            if overlap := len(text_bigrams & get_bigrams(template_text)):
                dice = Fraction(
                    2 * overlap, len(text_bigrams) + len(get_bigrams(template_text))
                )
                candidates.append((dice, overlap, name))
        dice, _, name = max(candidates, default=(0, 0, None))
        return (name, float(dice)) if dice >= Fraction(3, 5) else (None, None)

    templates = [
        LicenseTemplate(f"L{seed}", "made up", generate_text(seed, seed, 5))
        for seed in range(25)
    ]
    texts = [generate_text(-seed, seed % 40, 5) for seed in range(400)]
    results = collect_in_order(
        scan_licenses(documents(texts), templates, threshold=0.6)
    )
    assert [(row["license"], row["dice"]) for row in results] == list(
        map(find_best_match, texts)
    )
    assert 50 < sum(row["license"] is None for row in results) < 350
    assert (
        collect_in_order(scan_licenses(documents(texts[9:10]), []))[0]["licenses"] == []
    )


def test_detects_licenses_without_surrounding_blank_lines(documents):
    # The text surrounding the licenses is synthetic.
    cases = [
        (
            separator.join(
                [
                    generate_text(1, 250),
                    textwrap.fill(LICENSE_TEXTS[name], width),
                    generate_text(2, 250),
                ]
            ),
            name,
        )
        for name in ("MIT", "GPL-3.0", "BSD-3-Clause")
        for separator, width in (("\n", 78), (". ", 10_000))
    ]
    results = collect_in_order(scan_licenses(documents([text for text, _ in cases])))
    expected = [(name, 1.0, [name]) for _, name in cases]
    assert [
        (row["license"], row["dice"], row["licenses"]) for row in results
    ] == expected


def test_detects_licenses_spanning_many_paragraphs(documents):
    # The long license and the text surrounding the licenses are synthetic.
    long_template = LicenseTemplate("Long", "made up", generate_text("long", 3000))
    texts_by_license = {
        "MIT": LICENSE_TEXTS["MIT"],
        "BSD-2-Clause": LICENSE_TEXTS["BSD-2-Clause"],
        "Long": long_template.text,
    }
    texts = [
        "\n\n".join(
            [
                generate_text(1, 2000),
                *textwrap.wrap(license_text, 78),
                generate_text(2, 250),
            ]
        )
        for license_text in texts_by_license.values()
    ]
    results = collect_in_order(
        scan_licenses(documents(texts), [*default_templates(), long_template])
    )
    assert [(row["license"], row["dice"]) for row in results] == [
        (name, 1.0) for name in texts_by_license
    ]


def test_license_fragment_is_not_reported_as_another_license(documents):
    # These notices are synthetic.
    cases = [
        (
            " ".join(LICENSE_TEXTS["GPL-2.0"].split()).replace(
                "version 2", "version\n2"
            ),
            ["GPL-2.0"],
        ),
        ("This work is licensed under CC BY-\nNC 4.0.", ["CC-BY-NC-4.0"]),
        ("This project is licensed under the MIT License.\n" * 20_000, ["MIT"]),
        *[
            ("\n".join(LICENSE_TEXTS[name] for name in names), names)
            for names in (["GPL-2.0", "GPL-3.0"], ["BSD-2-Clause", "BSD-3-Clause"])
        ],
    ]
    texts, expected = zip(*cases)
    assert (
        tuple(
            row["licenses"] for row in collect_in_order(scan_licenses(documents(texts)))
        )
        == expected
    )


def test_scores_every_contiguous_span_of_lines_and_sentences(documents):
    def score_passage(passage):
        passage_bigrams = set(make_ngrams(passage.split(), 2))
        dice, overlap, name = max(
            (
                2
                * len(passage_bigrams & bigrams)
                / (len(passage_bigrams) + len(bigrams)),
                len(passage_bigrams & bigrams),
                name,
            )
            for name, bigrams in bigrams_by_license.items()
        )
        return (overlap, dice, name) if dice >= 0.7 else (0, None, None)

    def find_best_match(segments):
        spans = combinations(range(len(segments) + 1), 2)
        return max(
            score_passage(" ".join(segments[start:stop])) for start, stop in spans
        )[1:]

    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"L{seed}", "made up", generate_text(seed, seed, 6))
        for seed in range(6, 30, 3)
    ]
    bigrams_by_license = {
        name: set(make_ngrams(text.split(), 2)) for name, _, text in templates
    }
    segmented_texts = [
        [
            generate_text(rng.random(), rng.randint(1, 6), 6)
            for _ in range(rng.randint(1, 25))
        ]
        for _ in range(200)
    ]
    separators = "\n", ". ", "!\n", "\n\n"
    texts = [
        "".join(segment + rng.choice(separators) for segment in segments)
        for segments in segmented_texts
    ]
    results = collect_in_order(
        scan_licenses(documents(texts), templates, threshold=0.7)
    )
    assert [(row["dice"], row["license"]) for row in results] == list(
        map(find_best_match, segmented_texts)
    )
    assert 20 < sum(row["license"] is None for row in results) < 180

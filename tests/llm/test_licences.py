"""Test licence scanning on known examples and against brute-force window matching."""

import random
from collections import Counter
from itertools import combinations

import pytest

from revload.llm import licences, queries
from revload.llm.licence_templates import TEMPLATES, Template, read_templates
from tests.llm.corpora import collect_by_id, make_documents_df, read_texts

NOTICES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}


def brute_force_matches(words, templates, threshold):
    windows = []
    for template_idx, template in enumerate(templates):
        bigram_counts = Counter(zip(template.text.split(), template.text.split()[1:]))
        best_by_start = {}
        for first, last in combinations(range(len(words)), 2):
            overlap = (
                bigram_counts & Counter(zip(words[first:last], words[first + 1 :]))
            ).total()
            total_bigrams = last - first + bigram_counts.total()
            if 2 * overlap >= threshold * total_bigrams - 1e-9:
                window = (
                    total_bigrams - 3 * overlap,
                    first,
                    last,
                    template_idx,
                    2 * overlap / total_bigrams,
                )
                best_by_start[first] = min(best_by_start.get(first, window), window)
        windows += best_by_start.values()
    matches = []
    for _, first, last, template_idx, dice in sorted(windows):
        if all(last <= start or end <= first for start, end, *_ in matches):
            matches.append((first, last, templates[template_idx].licence, dice))
    return [
        (name, 2 * first, 2 * last + 1, dice)
        for first, last, name, dice in sorted(matches)
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_size_bounds_preserve_all_matches(spark, threshold):
    rng = random.Random(9)
    template_words = [rng.choices("abcde", k=rng.randint(3, 12)) for _ in range(6)]
    templates = [
        Template(f"L{n}", "permissive", " ".join(w))
        for n, w in enumerate(template_words)
    ]
    word_lists = [
        [
            rng.choice([word] * 7 + ["x", "a"])
            for w in rng.choices(template_words, k=3)
            for word in w
        ]
        for _ in range(120)
    ]
    rows_by_id = collect_by_id(
        licences.scan(
            make_documents_df(spark, map(" ".join, word_lists)), templates, threshold
        )
    )
    for n, words in enumerate(word_lists):
        matches = [(m.licence, m.start, m.end, m.dice) for m in rows_by_id[n].matches]
        assert matches == brute_force_matches(words, templates, threshold)


def test_distinguishes_similar_templates(spark):
    texts = [f"😀 intro\n{template.text.upper()}\nmore prose" for template in TEMPLATES]
    rows_by_id = collect_by_id(licences.scan(make_documents_df(spark, texts)))
    for n, template in enumerate(TEMPLATES):
        assert [(m.licence, m.dice) for m in rows_by_id[n].matches] == [
            (template.licence, 1.0)
        ]


def test_matches_reworded_and_commented_licences_but_not_mentions(spark):
    mit_text = next(
        template.text for template in TEMPLATES if template.licence == "MIT"
    )
    texts = [
        "/*"
        + mit_text.replace("\n", "\n * ").replace("THE AUTHORS", "ACME LTD")
        + "/ int main() {}",
        "é Released under the MIT licence. All rights reserved.",
        "MIT has a license office, and all the rights are reserved for public use.",
    ]
    rows_by_id = collect_by_id(licences.scan(make_documents_df(spark, texts)))
    assert rows_by_id[0].licences == ["MIT"] and 0.9 < rows_by_id[0].matches[0].dice < 1
    assert [texts[1][m.start : m.end] for m in rows_by_id[1].matches] == [
        "Released under the MIT licence",
        "All rights reserved",
    ]
    assert [rows_by_id[n].category for n in range(3)] == [
        "permissive",
        "reserved",
        None,
    ]


def test_loads_templates_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("For use inside the house only.")
    templates = read_templates(str(tmp_path), "restricted")
    docs = make_documents_df(spark, ["NB: for use inside the house only!"])
    [row] = licences.scan(docs, templates).collect()
    assert (row.licences, row.category) == (["House-1.0"], "restricted")


def test_query_detects_exactly_the_expected_notices(spark, books):
    rows_by_id = collect_by_id(queries.licence_matches(spark, books["medium"]))
    for doc_id, text in read_texts(books["medium"]).items():
        assert rows_by_id[doc_id].licences == [
            name for notice, name in NOTICES.items() if notice in text
        ]

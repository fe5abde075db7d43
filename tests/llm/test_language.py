import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import language
from rowtide.llm.jobs import language_id
from rowtide.llm.language import LanguageProfiles, filter_known_languages
from tests.llm.support import SYLLABLES, TextGenerator, make_corpus, edge_case_rows
from tests.support import to_multiset


def gram_hash(gram):
    value = 1
    for letter in gram:
        value = (
            ((value ^ value >> 29) + ord(letter)) * int(language._MULTIPLIER) % 2**64
        )
    return value >> 24


def reference_profile(texts, size):
    runs = (
        run for text in texts for is_word, run in groupby(text, str.isalpha) if is_word
    )
    word_counts = Counter(
        "\0" + "".join(letter.lower()[0] for letter in run) + "\0" for run in runs
    )
    counts = Counter()
    for word, frequency in word_counts.items():
        for n in (1, 2, 3, 4):
            for start in range(len(word) - n + 1):
                counts[word[start : start + n]] += frequency
    del counts["\0"]
    ranked = sorted(counts, key=lambda gram: (-counts[gram], gram_hash(gram)))
    return {gram: rank for rank, gram in enumerate(ranked[:size])}


def test_predictions_match_out_of_place_distance_on_edge_cases(odd_docs):
    rows, size = edge_case_rows(), 400
    reference_profiles = {
        lang: reference_profile([row[1] or "" for row in rows if row[2] == lang], size)
        for lang in sorted(SYLLABLES)
    }

    def predict_language(text):
        if not (text_profile := reference_profile([text or ""], 50)):
            return "und", 0.0
        distances = {
            lang: sum(
                abs(ranks[g] - rank) if g in ranks else size
                for g, rank in text_profile.items()
            )
            for lang, ranks in reference_profiles.items()
        }
        return min(distances, key=distances.get), 1 - min(distances.values()) / (
            size * len(text_profile)
        )

    profiles = LanguageProfiles.learn(odd_docs, language_size=size, text_size=50)
    actual = odd_docs.select("doc_id", profiles.identify("text"))
    assert to_multiset(actual) == to_multiset(
        [(row[0], predict_language(row[1])) for row in rows]
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        language_id(spark, sample_dir).where("held_out").join(docs, "doc_id").toPandas()
    )
    assert 200 < len(predictions) < 300
    assert (predictions.lang_pred == predictions.lang).mean() >= 0.98


def test_filter_drops_only_texts_without_a_known_language(spark):
    generators = {lang: TextGenerator(lang) for lang in SYLLABLES}
    rows = [
        (n, generators[lang].text(), lang) for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    unknown = [(100, "Совсем другой язык"), (101, "404 ???"), (102, None)]
    docs = make_corpus(spark, [*rows, (50, generators["south"].line(4)), *unknown])
    filtered = filter_known_languages(docs, LanguageProfiles.learn(docs))
    assert to_multiset(filtered) == to_multiset(docs.where("doc_id < 100"))


def test_language_is_undetermined_without_training_data(spark, no_docs):
    prediction_col = LanguageProfiles.learn(no_docs).identify("text")
    assert to_multiset(
        make_corpus(spark, ["words"]).select(prediction_col)
    ) == to_multiset([(("und", 0.0),)])
    assert no_docs.select(prediction_col).collect() == []


def reference_gram_counts(texts, groups, max_order):
    counts = Counter()
    for text, group in zip(texts, groups):
        for run in (run for is_word, run in groupby(text, str.isalpha) if is_word):
            word = "\0" + "".join(letter.lower()[0] for letter in run) + "\0"
            for n in range(1, max_order + 1):
                grams = (word[start : start + n] for start in range(len(word) - n + 1))
                counts.update(
                    group << 40 | gram_hash(gram) for gram in grams if gram != "\0"
                )
    return sorted(counts.items())


def gram_counts(texts, groups, max_order=4):
    keys, counts = language._count_ngrams(pa.array(texts), np.array(groups), max_order)
    return list(zip(keys.tolist(), counts.tolist()))


@pytest.mark.parametrize("longest", [1, 2, 4, 9])
@pytest.mark.parametrize("step", [7, 2**19])
def test_ngram_counts_match_reference_across_alphabets_and_batch_sizes(
    monkeypatch, longest, step
):
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", step)
    ideographs = "".join(map(chr, range(0x4E00, 0x5400)))
    texts = [
        *((row[1] or "")[:500] for row in edge_case_rows()),
        ideographs * 2,
        "𐐀𐐨 a",
        "",
    ]
    groups = [n % 3 * 100 for n in range(len(texts))]
    assert gram_counts(texts, groups, longest) == reference_gram_counts(
        texts, groups, longest
    )
    assert gram_counts(["", "12 !"], [0, 1], longest) == []


def test_ngram_counts_are_merged_on_hash_collision(monkeypatch):
    monkeypatch.setattr(language, "_MULTIPLIER", np.uint64(2**22))
    texts = [TextGenerator().text()]
    assert gram_counts(texts, [0]) == reference_gram_counts(texts, [0], 4)


def test_ngram_counting_does_not_allocate_a_key_per_occurrence():
    text = TextGenerator().text(lines=1000)
    gram_counts(["fills the table of letters"], [0])
    tracemalloc.start()
    try:
        gram_counts([text], [0])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 50 * len(text)

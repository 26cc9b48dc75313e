"""Tests for language identification on synthetic languages and held-out documents."""

import numpy as np
import pytest

from reelmark.llm import queries
from reelmark.llm.language import UNDETERMINED, train_language_model
from reelmark.runtime.session import local_frame
from tests.llm.support import generate_text
from tests.support import rows_of

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ta ne ri mo su ka",
    "bb": "sch ung ei ber ta ne",
    "cc": "ño és ça lu ri mo",
}
UNDETERMINED_RESULT = {"lang": UNDETERMINED, "score": 0, "shares": {}}


def generate_language_text(lang: str, num_words: int, seed: int = 100) -> str:
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 300, seed))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return train_language_model(
        local_frame(spark, [*rows, (None, "xq"), ("dd", None)], LABELLED_SCHEMA)
    )


def identify(frame, model, texts: list) -> list[dict]:
    docs_df = frame([(text, 0) for text in texts], "text string, lang long")
    return [
        row.lang.asDict()
        for row in docs_df.withColumn("lang", model.identify("text")).collect()
    ]


@pytest.mark.parametrize(
    "words",
    [{"bb": 8}, {"aa": 500}, {"aa": 90, "cc": 210}, {"aa": 300, "bb": 180, "cc": 20}],
    ids=str,
)
def test_detects_languages_and_their_proportions(frame, model, words):
    (prediction,) = identify(
        frame,
        model,
        [" ".join(generate_language_text(*part) for part in words.items())],
    )
    shares = {lang: count / sum(words.values()) for lang, count in words.items()}
    assert prediction["shares"] == pytest.approx(shares, abs=0.04)
    assert prediction["lang"] == max(shares, key=shares.get)
    assert prediction["score"] == pytest.approx(max(shares.values()), abs=0.04)


def test_single_foreign_word_does_not_add_a_language(frame, model):
    (prediction,) = identify(
        frame, model, [f"{generate_language_text('aa', 200)} ungeischber"]
    )
    assert prediction["shares"] == {"aa": 1}


def test_long_text_is_not_truncated(frame, model):
    (prediction,) = identify(
        frame,
        model,
        [
            f"{generate_language_text('aa', 80_000)} {generate_language_text('bb', 120_000)}"
        ],
    )
    assert prediction["shares"] == pytest.approx({"aa": 0.4, "bb": 0.6}, abs=0.02)


def test_unknown_script_returns_known_language_with_zero_score(frame, model):
    (prediction,) = identify(frame, model, ["Это совсем другой язык, 完全に別の言語"])
    assert prediction["lang"] in SYLLABLES
    assert prediction["score"] == 0


def test_texts_without_letters_are_undetermined(frame, model):
    texts = [None, "", " \n", "12 + 3 = 15!", "😀 — €", generate_language_text("cc", 9)]
    predictions = identify(frame, model, texts * 2)
    assert (
        predictions
        == [*[UNDETERMINED_RESULT] * 5, {"lang": "cc", "score": 1, "shares": {"cc": 1}}]
        * 2
    )
    assert identify(frame, model, []) == []


def test_ties_are_broken_alphabetically(frame):
    tied_model = train_language_model(
        frame(
            [
                ("y", generate_language_text("aa", 99)),
                ("x", generate_language_text("aa", 99)),
            ],
            LABELLED_SCHEMA,
        )
    )
    (prediction,) = identify(frame, tied_model, [generate_language_text("aa", 20)])
    assert (prediction["lang"], prediction["score"]) == ("x", 0.5)


def test_training_learns_distributions_and_enforces_max_languages(frame, model):
    assert model.languages == tuple(SYLLABLES)
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert identify(
        frame, train_language_model(frame([], LABELLED_SCHEMA)), ["word"]
    ) == [UNDETERMINED_RESULT]
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            frame([("x", "a"), ("y", "b")], LABELLED_SCHEMA), max_languages=1
        )


def test_query_accuracy_on_held_out_documents(spark, table_folder):
    data_dir = table_folder("sf0.01")
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, data_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    pairs = rows_of(held_out_df, "lang", "lang_pred")
    assert (
        sum(lang == predicted for lang, predicted in pairs) >= 0.99 * len(pairs) > 200
    )

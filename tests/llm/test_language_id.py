import numpy as np
import pyarrow as pa
from pyspark.sql.functions import avg, col

from orderlake.llm import LanguageProfiles
from orderlake.llm.arrays import mix64
from orderlake.llm.language_id import bundle, count_trigrams
from orderlake.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic languages. The first two use the same letters in reverse order.
SYLLABLES = {
    "up": ["abc", "bcd", "cde"],
    "down": ["cba", "dcb", "edc"],
    "greek": ["αβ", "γδ", "εζ"],
}


def fit(spark, rows):
    return LanguageProfiles.fit(
        with_clashing_columns(spark.createDataFrame(rows, "lang string, text string"))
    )


def predict_languages(spark, profiles, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", profiles.predict("text").alias("closest")
    )
    return [
        prediction
        for _, (prediction,) in sorted(collect_by_id(predictions_df, "closest").items())
    ]


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def letter_vector(letter):
        hash_words = mix64((0 if letter == " " else ord(letter)) << 32 | np.arange(4))
        return 1 - 2 * np.unpackbits(hash_words.view(np.uint8)).astype(int)

    normalized = " éa b " + "cd" * 300 + " "
    trigrams = zip(normalized, normalized[1:], normalized[2:])
    expected = sum(
        np.roll(letter_vector(a), 128)
        * np.roll(letter_vector(b), 64)
        * letter_vector(c)
        for a, b, c in trigrams
    )
    assert np.array_equal(
        bundle(*next(count_trigrams(pa.array(["Éa, 1 B\n" + "cd" * 300]))), 256),
        expected,
    )


def test_classifies_unseen_texts_and_returns_undetermined_without_letters(spark):
    rows = [
        (lang, generate_text(seed, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in (0, 1, 1)
    ]
    profiles = fit(spark, [*rows, (None, "abc"), ("up", None), ("digits", "123")])
    unseen_texts = [
        generate_text(9, 8, syllables).upper() for syllables in SYLLABLES.values()
    ]
    mixed_text = f"{generate_text(1, 2000, SYLLABLES['up'])} {generate_text(1, 30_000, SYLLABLES['down'])}"
    predictions = predict_languages(
        spark, profiles, [*unseen_texts, mixed_text, "中", None, "", "12 ½ 😀"]
    )

    assert profiles.languages == ("down", "greek", "up")
    assert [lang for lang, _ in predictions[:4]] == [*SYLLABLES, "down"] and all(
        0.7 < score <= 1 for _, score in predictions[:4]
    )
    assert predictions[4].lang in SYLLABLES and 0 <= predictions[4].score < 0.1
    assert predictions[5:] == [("und", 0)] * 3


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    identical_profiles = fit(spark, [("b", "same text"), ("a", "same text")])
    assert predict_languages(spark, identical_profiles, ["same"])[0].lang == "a"
    assert predict_languages(spark, identical_profiles, []) == []
    assert predict_languages(spark, fit(spark, []), ["some text"]) == [("und", 0)]


def test_held_out_accuracy(spark, data_dir):
    snapshot_dir = data_dir / "sf0.01"
    labelled_df = read_table(spark, snapshot_dir, "documents")
    held_out_df = (
        predicted_languages(spark, snapshot_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.96
    )

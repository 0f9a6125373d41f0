import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import documents, invented_words, long_text, with_extra_columns
from tests.snapshots import dicts, tuples
from tracklake.llm import queries
from tracklake.session import materialize

LABELLED_SCHEMA = "doc_id long, text string, lang string"
DOCUMENTS_SCHEMA = f"{LABELLED_SCHEMA}, source string, n_chars long"
# Synthetic languages keyed by real language codes.
SYLLABLES = {
    "en": "th ing er ly sh ou ed wh an st",
    "fr": "eau é oi que ment ç è aux ier ré",
}


def write_tables(spark, output_dir, rows, benchmark_texts):
    docs_df = documents(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    with_extra_columns(
        docs_df, "score", "lang_pred", "lines_removed", "kept"
    ).write.parquet(f"{output_dir}/documents.parquet")
    documents(
        spark, enumerate(benchmark_texts), "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)

    def generate_text(language, num_words=80):
        return " ".join(
            "".join(rng.choices(SYLLABLES[language].split(), k=3))
            for _ in range(num_words)
        )

    texts = {
        doc_id: generate_text(language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    }
    benchmark_text = generate_text("en", 20)
    boilerplate = generate_text("en", 30)
    rows = [
        (doc_id, text, [*SYLLABLES][doc_id % 2], "news")
        for doc_id, text in texts.items()
    ]
    rows += [
        (100, None, "en", "news"),
        (101, "", None, None),
        (102, "12 34", "fr", "news"),
        (200, boilerplate, "en", "shop"),
        (202, boilerplate, "en", "shop"),
        (201, f"{boilerplate}\n{generate_text('en')}", "en", "shop"),
        (300, f"{boilerplate}\n{texts[0]}", "en", "shop"),
        (301, f"{texts[1]} oi", "fr", "blog"),
        rows[2],
        (
            400,
            f"{generate_text('en')} {benchmark_text.upper()} {generate_text('en')}",
            "en",
            "news",
        ),
        (500, generate_text("fr"), None, None),
        (501, f"{long_text()[:60_000]} {generate_text('en', 20_000)}", "en", "blog"),
        (None, generate_text("en"), "en", "news"),
    ]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, [benchmark_text]
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs_df = queries.read_table(spark, corpus, "documents")
    expected_dtypes, dropped_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, corpus), as_table=True
        )
        assert docs_df.dtypes == expected_dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in tuples(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert dropped_ids == {
        "language_id": [100, 101, 102],
        "line_dedup": [],
        "near_dedup": [2, 202, 300, 301],
        "decontamination": [400],
    }
    rows_by_id = {row["doc_id"]: row for row in dicts(docs_df)}
    assert rows_by_id[500]["lang"] == "fr"
    assert all(
        "\n" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in rows_by_id.values()
    )
    assert all(
        row["score"] == row["lines_removed"] == row["row"] == "kept"
        for row in rows_by_id.values()
    )

    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    encoded = tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus), "doc_id", "piece_ids"
    )
    assert dict(encoded) == {
        doc_id: reference_tokenizer.encode(row["text"])
        for doc_id, row in rows_by_id.items()
    }


def test_line_and_near_dedup_keep_one_of_exact_duplicates(spark):
    text = "the first line of a copied page\nand the second line of it"
    docs_df = documents(
        spark,
        [(doc_id, text, "en", "news", len(text)) for doc_id in range(4)],
        DOCUMENTS_SCHEMA,
    )
    deduped_df = corpus_pipeline.keep_one_of_each_group(
        spark, corpus_pipeline.strip_boilerplate(spark, docs_df, ""), ""
    )
    assert tuples(deduped_df, "doc_id", "text") == [(0, text)]


def test_line_and_near_dedup_keep_one_intact_article_of_near_duplicates(spark):
    article = " ".join(invented_words(random.Random(1), 300))
    texts = [
        f"{article}\nviewed {i} times" if i < 3 else f"story number {i}"
        for i in range(500)
    ]
    docs_df = documents(
        spark,
        [(doc_id, text, "en", "news", len(text)) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    deduped_df = corpus_pipeline.keep_one_of_each_group(
        spark, corpus_pipeline.strip_boilerplate(spark, docs_df, ""), ""
    )
    assert tuples(deduped_df, "doc_id", "text") == [
        row for row in enumerate(texts) if row[0] not in (1, 2)
    ]


def test_corrects_mislabelled_languages_when_most_labels_are_correct(spark):
    rng = random.Random(3)
    languages = [*SYLLABLES] * 2000
    texts = [
        " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(40))
        for lang in languages
    ]
    rows = [
        (doc_id, texts[doc_id], "fr" if doc_id < 20 else languages[doc_id])
        for doc_id in range(len(texts))
    ]
    identified_df = corpus_pipeline.keep_identified_languages(
        spark, documents(spark, rows, LABELLED_SCHEMA), ""
    )
    assert tuples(identified_df, "doc_id", "lang") == list(enumerate(languages))


def test_drops_documents_below_min_language_score(spark, monkeypatch):
    # Text in an unseen alphabet scores about 0.5.
    monkeypatch.setattr(corpus_pipeline, "MIN_LANGUAGE_SCORE", 0.7)
    rng = random.Random(2)
    # Synthetic languages with disjoint alphabets, each from a different language family.
    alphabets = {
        "en": "abcd",
        "fr": "efgh",
        "ru": "ijkl",
        "fi": "mnop",
        "tr": "qrst",
        None: "αβγδ",
    }
    labels = enumerate([*alphabets] * 9)
    rows = [
        (doc_id, "".join(rng.choices(alphabets[lang] + " ", k=300)), lang)
        for doc_id, lang in labels
    ]
    docs_df = documents(spark, rows, LABELLED_SCHEMA)
    assert tuples(corpus_pipeline.keep_identified_languages(spark, docs_df, "")) == [
        row for row in rows if row[2]
    ]


def test_keeps_texts_when_corpus_has_no_language_labels(spark, caplog):
    docs_df = documents(
        spark,
        [(1, "some words", None, "news", 10), (2, "12", None, "news", 2)],
        DOCUMENTS_SCHEMA,
    )
    assert tuples(
        corpus_pipeline.keep_identified_languages(spark, docs_df, ""), "doc_id"
    ) == [(1,)]
    assert "languages cannot be told" in caplog.text


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert tuples(result) == [] and {"doc_id", "piece_ids", "n_pieces"} <= set(
        result.columns
    )

"""Test language identification accuracy on held-out documents and the weighting of its signals."""

import html

import pytest

from repostnet.llm.corpus import read_table
from repostnet.llm.language_id import identify_languages, train_text_model
from tests import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_pages_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, crawl):
    return train_text_model(
        read_table(spark, crawl, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def held_out(crawl):
    return [row for row in brute_force.records(crawl, "documents") if row["doc_id"] % 2]


def page(text, declared_lang=None):
    return f"<html {f'lang={declared_lang}' if declared_lang else ''}><p>{html.escape(text)}"


def predict_languages(spark, model, pages):
    return [
        row[2]
        for row in collect_sorted_rows(
            identify_languages(make_pages_df(spark, pages), model)
        )
    ]


def test_identifies_held_out_texts_despite_english_lang_attribute(
    spark, model, held_out
):
    pages = [
        ("https://mixed.example.com/", page(row["text"], "en-US")) for row in held_out
    ]
    predicted = predict_languages(spark, model, pages)
    assert sum(
        lang == row["lang"] for lang, row in zip(predicted, held_out)
    ) >= 0.98 * len(held_out)


def test_page_without_text_falls_back_to_most_specific_signal(spark, model, held_out):
    def make_site_pages(url, lang, n_pages):
        texts = [
            row["text"]
            for row in held_out
            if row["lang"] == lang and row["n_chars"] > 800
        ]
        return [
            (url, page(text, lang if i % 2 else None))
            for i, text in enumerate(texts[:n_pages])
        ]

    context_pages = make_site_pages("http://big.com", "en", 60) + make_site_pages(
        "http://fr.big.com", "fr", 9
    )
    context_pages += make_site_pages("http://www.small.co.uk", "es", 9)
    cases = [
        ("http://fr.big.com/a", None, "fr"),
        ("http://new.small.co.uk", "", "es"),
        ("http://unseen.de", page("404"), "de"),
        (
            "http://unseen.org",
            '<meta http-equiv="Content-Language" content="DE-at">',
            "de",
        ),
        ("http://unseen.net", page("", "tlh"), "en"),
        (None, None, "en"),
        (*make_site_pages("http://fr.big.com/b", "de", 1)[0], "de"),
    ]
    predicted = predict_languages(
        spark, model, context_pages + [case[:2] for case in cases]
    )
    assert predicted[len(context_pages) :] == [case[2] for case in cases]


def test_every_edge_case_row_gets_a_probability(spark, model):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(text, text) for text in EDGE_CASE_TEXTS])
    )
    rows = collect_sorted_rows(identify_languages(pages_df.union(pages_df), model))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0.25 <= row[3] <= 1 for row in rows)
    assert predict_languages(spark, model, []) == []


def test_model_without_languages_predicts_null(spark):
    empty_model = train_text_model(make_documents_df(spark, [None, "123"]))
    assert predict_languages(
        spark, empty_model, [("http://a.de", page("Text", "de"))]
    ) == [None]

"""Tests that language identification uses page text, or other signals if it is inconclusive."""

import pytest

from dewline.llm.language import identify_languages, extract_visible_text
from dewline.llm.naive_bayes import fit_naive_bayes
from tests.build import table
from tests.compare import values
from tests.llm.samples import documents, prose, add_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, label string"


@pytest.fixture(scope="module")
def model(spark):
    languages = ["de", "en", "fr"] * 10
    docs_df = documents(prose(i, 200, language) for i, language in enumerate(languages))
    return fit_naive_bayes(docs_df, table(LABELS_SCHEMA, enumerate(languages)))


def pages(rows):
    return add_conflicting_columns(
        table("page_id bigint, url string, html string", rows)
    )


def page(language=None, declared=None, seed=0, count=40):
    """Build a synthetic HTML page whose navigation menu is always in English."""
    attributes = f' class="x" lang="{declared}"' if declared else ""
    body = prose(f"page{seed}", count, language) if language else ""
    return f"<html{attributes}><nav>{prose(seed, 200)}</nav><p>{body}</p></html>"


def test_extracts_only_visible_content():
    markup = b'<STYLE>p{}</style><script>"</p>"</script><!-- a > b -->caf&eacute;<b>1 < 2<nav>menu'
    assert extract_visible_text(markup).decode() == "café 1 < 2"
    assert (
        extract_visible_text(b"a&#" + b"9" * 5000 + b";&#xD800;") == "a \ufffd".encode()
    )


def test_identifies_language_from_each_signal(model):
    host_languages = {
        "de.portal.example.com": "de",
        "fr.portal.example.com": "fr",
        "www.boutique.co.uk": "fr",
        "one.test": "de",
        **{f"site{i}.com": "en" for i in range(8)},
    }
    crawl = [
        (None, f"https://{host}/{i}", page(language, language, f"{host}{i}"))
        for host, language in host_languages.items()
        for i in range(20)
    ]
    cases = [
        ("https://de.portal.example.com/x", page("fr", declared="de"), "fr"),
        ("HTTP://user@DE.portal.example.com.:8080?x", page(), "de"),
        ("fr.portal.example.com/x", None, "fr"),
        ("https://new.boutique.co.uk", page(), "fr"),
        ("https://other.co.uk", page(), "en"),
        ("https://two.test/", page(), "de"),
        ("https://unseen.at/", page(), "de"),
        ("https://unseen.org/", page(declared="FR-ca"), "fr"),
        ("https://unseen.net/", page(declared="xx"), "en"),
        (None, None, "en"),
    ]
    rows = [(i, url, html) for i, (url, html, _) in enumerate(cases)]
    actual = values(
        identify_languages(pages(crawl + rows), model), "page_id", "lang", "host"
    )
    assert [row[1] for row in actual[: len(cases)]] == [
        language for _, _, language in cases
    ]
    assert all(
        language == host_languages[host] for _, language, host in actual[len(cases) :]
    )
    assert len(actual) == len(crawl + rows)


def test_lang_attribute_shared_by_all_pages_has_no_effect(model):
    languages = ["de"] * 60 + ["en"] * 30 + ["fr"] * 30
    crawl = [(i, None, page(language, "en", i)) for i, language in enumerate(languages)]
    result_df = identify_languages(
        pages([(-1, None, page(declared="en")), *crawl]), model
    )
    assert values(result_df)[0] == (
        -1,
        None,
        "en",
        None,
        "de",
        pytest.approx(0.5, abs=0.03),
    )


def test_posterior_matches_manual_calculation_with_long_duplicate_pages(model):
    german_row = (1, "http://a.test", page("de", count=30_000))
    result_df = identify_languages(
        pages([german_row, german_row, (2, "http://a.test", "")]), model
    )
    # The crawl-wide prior for German is (2 + 1) / (2 + 3); the host's two pages raise it to 3.2 / 4.
    assert values(result_df) == [
        *[(1, "a.test", None, "de", "de", 1)] * 2,
        (2, "a.test", None, None, "de", pytest.approx(0.8)),
    ]


def test_handles_empty_pages_or_labels(model):
    assert identify_languages(pages([]), model).isEmpty()
    empty_model = fit_naive_bayes(documents([]), table(LABELS_SCHEMA, []))
    result_df = identify_languages(
        pages([(1, "not an address", page("de", "de"))]), empty_model
    )
    assert values(result_df) == [(1, None, "de", None, None, None)]

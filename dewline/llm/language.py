"""Identify the language of web pages by Bayesian fusion of four kinds of evidence.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a trigram model. The other factors are estimated from the pages
themselves, by summing their text-only posteriors per declared language, host, domain and suffix
(TLD). Priors are smoothed hierarchically: host towards domain, domain towards suffix, and suffix
towards the whole crawl. To avoid double counting, each level excludes the pages counted by the
level below, and each page is left out of its own prior. Host and domain counts are log-scaled
before being added to their parent, so that one very large site cannot dominate a suffix.

The pages are scanned once. Only a few numbers per page are materialized and joined, and hot hosts,
domains and suffixes are never shuffled.
"""

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.joins import join_groups
from dewline.llm.naive_bayes import NaiveBayes, softmax
from dewline.llm.texts import to_list_array, map_texts
from dewline.session import materialize

# Country-code TLDs, grouped by the majority language of their pages.
SUFFIX_LANGUAGES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_MAX_BROADCAST_GROUPS = 10_000

_HOST_PATTERN = r"^\s*+(?:[\w+.-]*+:?//)?+(?:[^/?#@]*+@)?([^/?#:\s]{1,253}?)\.?(?::\d*)?(?:[/?#]|\s*$)"
_DOMAIN_PATTERN = r"[^.]+\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$|(?:[^.]+\.)?[^.]+$"
_DECLARED_LANG_PATTERN = (
    r"""(?i)<html(?=\s)[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_BOILERPLATE_PATTERN = re.compile(
    r"<(?:(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\Z)|!--.*?(?:-->|\Z)|[^<>]*>)",
    re.IGNORECASE | re.DOTALL,
)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_INVALID_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")


@dataclass(frozen=True)
class SmoothingConfig:
    """Settings for weighting priors against observed pages.

    ``strength`` is the weight of the parent level's prior, as a pseudocount of pages. ``trust`` is
    the prior probability that a declared language or country-code TLD gives the correct language.
    """

    strength: float = 2.0
    trust: float = 0.8


def identify_languages(
    pages: DataFrame, model: NaiveBayes, smoothing: SmoothingConfig = SmoothingConfig()
) -> DataFrame:
    """Predict the language of each row of ``pages``, a table of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``host``, ``declared_lang``, ``text_lang`` (from the text alone), ``lang``
    and its posterior probability, ``confidence``. Languages are the labels of ``model``, and ties
    go to the first label. Missing evidence is ignored: a page with a null ``html`` is classified
    by its URL, and one with neither by the global prior. A model without labels gives null
    languages.
    """
    languages = F.lit(model.labels).cast("array<string>")
    evidence = materialize(_extract_page_evidence(pages, model))
    totals = _LanguageTotals(len(model.labels))
    global_counts = evidence.agg(totals.summed("own")).first()[0]
    global_prior = _array_literal(
        (np.array(global_counts) + 1) / (sum(global_counts) + len(global_counts))
    )

    hosts = _host_priors(evidence, totals, global_prior, languages, smoothing)
    # Declared language codes have at most three letters, so this table is safe to broadcast.
    declarations = evidence.groupBy("declared").agg(
        totals.summed("own").alias("declaring")
    )
    joined = join_groups(evidence, hosts, "host", _MAX_BROADCAST_GROUPS).join(
        F.broadcast(materialize(declarations)), "declared"
    )

    prior = F.when(F.col("host") == "", global_prior).otherwise(
        _posterior_mean(
            _array_subtract_clamped("in_host", "own"),
            F.col("domain_prior"),
            smoothing.strength,
        )
    )
    declared_likelihood = _declaration_likelihood(
        _array_literal(global_counts), languages, smoothing
    )
    joint = _array_multiply(
        _array_multiply(F.col("text_likelihood"), declared_likelihood), prior
    )

    def argmax_language(scores: str) -> Column:
        return F.get(
            languages, (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
        )

    return joined.withColumn("joint", joint).select(
        "page_id",
        F.nullif("host", F.lit("")).alias("host"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
        F.when(F.array_max("own") > 0, argmax_language("own")).alias("text_lang"),
        argmax_language("joint").alias("lang"),
        F.try_divide(F.array_max("joint"), _array_sum(F.col("joint"))).alias(
            "confidence"
        ),
    )


def extract_visible_text(page: bytes) -> bytes:
    """Extract visible text from HTML, removing boilerplate such as scripts, menus and footers."""
    content = _BOILERPLATE_PATTERN.sub(" ", page.decode(errors="replace"))
    return b" ".join(
        html.unescape(_INVALID_CHAR_REF_PATTERN.sub(" ", content)).encode().split()
    )


def _extract_page_evidence(pages: DataFrame, model: NaiveBayes) -> DataFrame:
    """Extract each page's grouping keys and text likelihoods.

    ``own`` is the page's contribution to group totals: its text-only posterior, or zeros if it has
    no text.
    """

    def compute_text_posteriors(html_pages: list[bytes]) -> pa.Array:
        texts = [extract_visible_text(page) for page in html_pages]
        has_text = np.array([[bool(text)] for text in texts])
        posteriors = softmax(model.log_likelihoods(texts)) * has_text
        return to_list_array(posteriors.ravel(), np.full(len(texts), len(model.labels)))

    def extract_lowercase(column: str, pattern: str) -> Column:
        return F.lower(F.coalesce(F.regexp_extract(column, pattern, 1), F.lit("")))

    uniform = F.array_repeat(F.lit(1.0), len(model.labels))
    return pages.select(
        "page_id",
        extract_lowercase("url", _HOST_PATTERN).alias("host"),
        extract_lowercase("html", _DECLARED_LANG_PATTERN).alias("declared"),
        map_texts(compute_text_posteriors, F.col("html"), "array<double>").alias("own"),
    ).withColumn(
        "text_likelihood",
        F.when(F.array_max("own") > 0, F.col("own")).otherwise(uniform),
    )


@dataclass(frozen=True)
class _LanguageTotals:
    """Element-wise sum aggregations over arrays with one value per language."""

    width: int

    def summed(self, column: str, damped: bool = False) -> Column:
        counts = [F.col(column)[i] for i in range(self.width)]
        sums = [
            F.coalesce(F.sum(F.log1p(n) if damped else n), F.lit(0.0)) for n in counts
        ]
        return F.array(*sums).cast("array<double>")

    def by(
        self, df: DataFrame, key: str, column: str, damped: bool = False
    ) -> DataFrame:
        """Group by ``key``, returning the row count ``n`` and the element-wise sum ``in_<key>``."""
        total = self.summed(column, damped).alias(f"in_{key}")
        return df.groupBy(key).agg(F.count("*").alias("n"), total)


def _host_priors(
    evidence: DataFrame,
    totals: _LanguageTotals,
    global_prior: Column,
    languages: Column,
    smoothing: SmoothingConfig,
) -> DataFrame:
    """Return each host's totals and a prior estimated from the rest of its domain and suffix."""
    hosts = totals.by(evidence, "host", "own")
    hosts = materialize(
        hosts.withColumn("domain", F.regexp_extract("host", _DOMAIN_PATTERN, 0))
    )
    domains = totals.by(hosts, "domain", "in_host", damped=True)
    domains = domains.withColumn("suffix", F.substring_index("domain", ".", -1))
    suffixes = totals.by(domains, "suffix", "in_domain", damped=True)

    suffix_language = F.coalesce(
        *(
            F.when(F.col("suffix").isin(*tlds), lang)
            for lang, tlds in SUFFIX_LANGUAGES.items()
        )
    )
    suffix_weights = _language_weights(
        languages, suffix_language, smoothing.trust, F.lit(0.0)
    )
    base_prior = _posterior_mean(suffix_weights, global_prior, 1 - smoothing.trust)
    suffix_prior = _posterior_mean(
        _sibling_totals("in_suffix", "in_domain"), base_prior, smoothing.strength
    )
    domains = join_groups(
        domains.withColumnRenamed("n", "hosts"),
        suffixes,
        "suffix",
        _MAX_BROADCAST_GROUPS,
    ).select(
        "domain",
        F.col("hosts").alias("n"),
        "in_domain",
        suffix_prior.alias("suffix_prior"),
    )

    sibling_counts = _sibling_totals("in_domain", "in_host")
    domain_prior = _posterior_mean(
        sibling_counts, F.col("suffix_prior"), smoothing.strength
    )
    return join_groups(
        hosts.withColumnRenamed("n", "pages"), domains, "domain", _MAX_BROADCAST_GROUPS
    ).select(
        "host", F.col("pages").alias("n"), "in_host", domain_prior.alias("domain_prior")
    )


def _declaration_likelihood(
    global_counts: Column, languages: Column, smoothing: SmoothingConfig
) -> Column:
    """Estimate P(declared | language) for each language from smoothed leave-one-out counts.

    This down-weights declarations from templates that specify English regardless of the content.
    """
    error_prob = (1 - smoothing.trust) / F.size(languages)
    prior = _language_weights(languages, F.col("declared"), smoothing.trust, error_prob)
    smoothed_counts = F.zip_with(
        _array_subtract_clamped("declaring", "own"),
        prior,
        lambda count, prob: count + smoothing.strength * prob,
    )
    likelihoods = F.zip_with(
        smoothed_counts,
        _array_subtract_clamped(global_counts, "own"),
        lambda count, total: count / (total + smoothing.strength),
    )
    uniform = F.array_repeat(F.lit(1.0), F.size(languages))
    return F.when(F.col("declared") == "", uniform).otherwise(likelihoods)


def _language_weights(
    languages: Column, target: Column, weight: float, default: Column
) -> Column:
    return F.transform(
        languages, lambda lang: F.when(lang == target, weight).otherwise(default)
    )


def _posterior_mean(counts: Column, prior_mean: Column, strength: float) -> Column:
    """Return the Dirichlet posterior mean, given ``prior_mean`` and concentration ``strength``."""
    divisors = F.array_repeat(_array_sum(counts) + strength, F.size(counts))
    smoothed_counts = F.zip_with(
        counts, prior_mean, lambda count, prob: count + strength * prob
    )
    return F.zip_with(smoothed_counts, divisors, lambda count, divisor: count / divisor)


def _sibling_totals(parent: str, child: str) -> Column:
    """Subtract a child's log-scaled contribution from its parent's totals."""
    return _array_subtract_clamped(
        parent, F.transform(child, lambda count: F.log1p(count))
    )


def _array_subtract_clamped(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: F.greatest(x - y, F.lit(0.0)))


def _array_multiply(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _array_literal(values) -> Column:
    return F.lit([float(value) for value in values]).cast("array<double>")

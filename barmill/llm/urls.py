"""Classify URLs by explicit rules, falling back to weighted term matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Terms that identify an adult, gambling, pharma spam or piracy site on their own.
STRICT_TERMS = """
    camgirl camgirls casino casinos cialis hentai keygen nsfw porn porno sportsbook viagra warez xxx
""".split()
# Terms that are far more common on those sites, ad sites and link farms than elsewhere.
SUSPECT_TERMS = """
    ads adserver adult bet bets betting crack erotic escort escorts gambling jackpot lottery nude
    payday pills poker replica roulette sex sexy slots spam torrent
""".split()
# Common words that are only a weak supporting signal.
SPAM_TERMS = """
    bonus buy cams cash cheap click dating discount farm free girls hot loan loans pharmacy prize
    track tracker win x
""".split()

_HITS_SCHEMA = "strict_hits int, soft_hits int, soft_weight int, terms array<string>"
_HITS_ARROW_TYPE = pa.struct(
    dict.fromkeys(("strict_hits", "soft_hits", "soft_weight"), pa.int32())
    | {"terms": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms that block a URL: any strict term, or enough distinct soft terms with enough weight."""

    strict: Sequence[str] = tuple(STRICT_TERMS)
    soft: Mapping[str, int] = field(
        default_factory=lambda: dict.fromkeys(SUSPECT_TERMS, 3)
        | dict.fromkeys(SPAM_TERMS, 1)
    )
    min_soft_terms: int = 2
    min_soft_weight: int = 4

    def hits(self, url: Column) -> Column:
        """Return the distinct strict and soft term counts, total soft weight and matched terms."""
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()

        @arrow_udf(_HITS_SCHEMA)
        def find_terms(urls: pa.Array) -> pa.Array:
            return pa.array(
                [_count_term_hits(automaton, url) for url in urls.tolist()],
                _HITS_ARROW_TYPE,
            )

        return find_terms(coalesce(url, lit("")).cast("binary"))

    def rejects(self, hits: Column) -> Column:
        meets_min_terms = hits["soft_hits"] >= self.min_soft_terms
        meets_min_weight = hits["soft_weight"] >= self.min_soft_weight
        return (hits["strict_hits"] > 0) | meets_min_terms & meets_min_weight


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Return the URL's ``host``, ``path``, ``rule``, ``verdict`` and term counts per ``page_id``.

    ``rules`` maps a host and path prefix, such as ``example.org/blog/``, to ``allow`` or ``block``.
    Rules also match subdomains. The longest matching rule takes precedence, with ties broken
    alphabetically. If no rule matches, the vocabulary is applied to the full percent-decoded URL.
    Terms must be delimited by non-letters, so ``essex`` does not match.

    A URL that is null or lacks ``://`` has an empty host and path, and null URLs are allowed. Rows
    are classified independently, regardless of id or length, so no shuffle is needed.
    """
    rules, vocabulary = rules or {}, vocabulary or UrlVocabulary()
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id",
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        vocabulary.hits(url).alias("hits"),
    )
    rule_matches = [
        when(_matches_rule(rule), lit([rule, rules[rule]]))
        for rule in sorted(rules, key=lambda rule: (-len(rule), rule))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    term_verdict = when(vocabulary.rejects(col("hits")), BLOCK).otherwise(ALLOW)
    return parsed_urls.select(
        "page_id",
        "host",
        "path",
        best_match[0].alias("rule"),
        coalesce(best_match[1], term_verdict).alias("verdict"),
        "hits.*",
    )


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    in_domain = concat(lit("."), "host").endswith(f".{host.lower()}")
    return in_domain & col("path").startswith(slash + path)


def _count_term_hits(
    automaton: ahocorasick.Automaton, url: bytes
) -> tuple[int, int, int, list[str]]:
    """Count term matches. Automaton values are (term, weight), with weight None if strict."""
    text = f" {unquote(url.decode(errors='replace')).lower()} "
    matches = {
        term: weight
        for end, (term, weight) in (automaton.iter(text) if len(automaton) else ())
        if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
    }
    soft_weights = [weight for weight in matches.values() if weight is not None]
    return (
        len(matches) - len(soft_weights),
        len(soft_weights),
        sum(soft_weights),
        sorted(matches),
    )

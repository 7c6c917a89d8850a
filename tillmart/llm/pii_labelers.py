"""Column expressions for extracting candidate PII spans and applying labeling functions to them.

A candidate is a struct of ``kind``, ``start``, ``end``, ``value`` and ``before`` (left context).
Patterns use possessive quantifiers and match only from the start of a character run. They are
equivalent to their backtracking forms, but use linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tillmart.llm.columns import let, prefix_scan

CONTEXT_CHARS = 40


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_extract_digits(value)).between(14, 19), passes_luhn).otherwise(
        False
    )


def _make_regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, and capitalised words that begin or end non-person entity names.
GIVEN_NAMES = _regex_alternation("""
    Ahmed Alice Ana Andrea Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel
    David Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Luis Lukas Manuel
    Maria María Marie Mary Michael Michel Miguel Mohammed Monika Nathalie Olga Patricia Paul Pedro
    Peter Petra Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Wei
    William Wolfgang Yuki
""")
NON_PERSON_WORDS = _regex_alternation("""
    Airport Avenue Bank Bridge Center Centre Church College Commons Company Foundation Hall
    Hospital Hotel Inc Institute Library License Museum Park Road School Street University
""")
_TITLES = _regex_alternation(
    "Mr Mrs Ms Mx Dr Prof Herr Frau Mme Monsieur Madame Sr Sra Señor Señora Dear"
)
_SENTENCE_STARTERS = _regex_alternation(
    "The And But For From With Ask Call Contact Hello Hi Meet Thanks When"
)
_STREET_TYPES = _regex_alternation(
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Way"
)
_KEY_PREFIXES = _regex_alternation(
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)
_SECRET_WORDS = _regex_alternation(
    "password passwd pwd passwort contraseña secret token key bearer"
)


@dataclass(frozen=True)
class EntityType:
    """Candidate pattern and labeling rules for one PII entity type.

    ``needs`` is a cheap prefilter regex that a text must match to have candidates. ``check``
    validates a value's format, ``known`` matches values containing a gazetteer entry, and ``cue``
    matches preceding context words. A ``certain`` type is PII if and only if it passes ``check``.
    """

    name: str
    pattern: str
    needs: str | None
    check: Callable[[Column], Column] | None
    known: str | None
    cue: str
    certain: bool = False


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PHONE_CUE = _regex_alternation(
    "phone tel telephone telefon téléphone teléfono mobile cell fax call"
)
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+"

ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        check=isnotnull,
        known=r"(?i)\.(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
        cue=_regex_alternation(
            "mail email e-mail mailto contact write courriel correo"
        ),
        certain=True,
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        needs="[0-9]",
        check=_is_ipv4_address,
        known=None,
        cue=_regex_alternation("ip address client host login visitor"),
        certain=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        needs="[0-9]",
        check=_is_card_number,
        known=r"^(?:4|5[1-5]|2[2-7]|3[04-8]|6011|65)",
        cue=_regex_alternation(
            "card visa mastercard amex credit debit karte carte tarjeta"
        ),
        certain=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[0-9]",
        check=lambda value: length(_extract_digits(value)).between(10, 15),
        known=r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        cue=_PHONE_CUE,
        certain=True,
    ),
    EntityType(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-]|[0-9] )(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![.-]?\w)",
        needs="[0-9]",
        check=_make_regex_matcher(r"^\(?[2-9]\d\d\D+[2-9]"),
        known=None,
        cue=_PHONE_CUE,
    ),
    EntityType(
        "national_id",
        r"\d(?<![\w+-]\d)\d\d-\d\d-\d{4}(?!-?\w)",
        needs="[0-9]",
        check=_make_regex_matcher(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        known=None,
        cue=_regex_alternation("ssn security taxpayer"),
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d|AKIA)"
        r"(?:[\w-]{16,}+|(?<=[=:\"']|[=:] )[\w-]{6,}+)(?![@/]|\.\w)",
        needs="[0-9K](?<=[0-9]|AK)",
        check=None,
        known=f"^{_KEY_PREFIXES}",
        cue=rf"\w*{_SECRET_WORDS}(?=(?: is)?\W*$)",
    ),
    EntityType(
        "street_address",
        rf"\d(?<![\w.-]\d)\d{{0,4}}+(?: {_CAPITALISED_WORD}){{1,3}} {_STREET_TYPES}\b",
        needs="[0-9]",
        check=None,
        known=f" {_STREET_TYPES}$",
        cue=_regex_alternation("address lives living resides deliver ship"),
    ),
    EntityType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,24}}+(?= \p{{Lu}})(?<!\b{_TITLES}|\b{_SENTENCE_STARTERS})"
        rf"(?: {_CAPITALISED_WORD}(?!\p{{L}})){{1,2}}+",
        needs=None,
        check=None,
        known=rf"^{GIVEN_NAMES} (?!.*\b{NON_PERSON_WORDS}\b)",
        cue=rf"(?:{_TITLES}|name is|named|signed|regards|sincerely)(?=\W*$)",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a text, ordered by entity type and then by position."""
    prefilters = sorted({entity.needs for entity in ENTITY_TYPES if entity.needs})

    def extract_spans(prefilter_hits: Column) -> Column:
        should_scan = {None: lit(True)} | {
            pattern: prefilter_hits[i] for i, pattern in enumerate(prefilters)
        }
        span_arrays = [
            when(should_scan[entity.needs], _found(text, entity))
            for entity in ENTITY_TYPES
        ]
        return flatten(array_compact(array(*span_arrays)))

    return let(array(*[text.rlike(pattern) for pattern in prefilters]), extract_spans)


def _found(text: Column, entity: EntityType) -> Column:
    """Extract the candidate spans for one entity type.

    Spark does not return match offsets, so they are derived from the match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return transform(
                matches,
                lambda value, i: struct(
                    lit(entity.name).alias("kind"),
                    (ends[i + 1] - length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                ),
            )

        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(prefix_scan(segment_lengths, lambda acc, x: acc + x), build_spans)

    def locate_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, entity.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    return let(regexp_extract_all(text, lit(entity.pattern), 0), locate_if_matched)


def select_by_entity_type(span: Column, values_by_type: Mapping[str, Column]) -> Column:
    """Return the value for the span's entity type, or null if there is none."""
    return coalesce(
        *[when(span["kind"] == name, value) for name, value in values_by_type.items()]
    )


def well_formed(span: Column) -> Column:
    """Return whether the value passes its entity type's format check, or null if there is none."""
    return select_by_entity_type(
        span,
        {
            entity.name: entity.check(span["value"])
            for entity in ENTITY_TYPES
            if entity.check
        },
    )


def _is_repetitive(span: Column) -> Column:
    return span["value"].rlike(r"^(\p{L}++) \1\b|^\W*+(\w)(?:\W|\2)++$")


def _has_known_part(span: Column) -> Column:
    return select_by_entity_type(
        span,
        {
            entity.name: span["value"].rlike(entity.known)
            for entity in ENTITY_TYPES
            if entity.known
        },
    )


def _is_known_public(span: Column) -> Column:
    public_patterns = {
        "email": r"(?i)^(?:no-?reply|info|admin|support|sales|webmaster)@",
        "ip": r"^(?:0|10|127|255|192\.168)\.",
        "local_phone": r"^\(?8(?:00|33|44|55|66|77|88)",
        "secret": r"(?i)example|changeme|placeholder|xxxx",
        "name": rf"\b{NON_PERSON_WORDS}\b",
    }
    return select_by_entity_type(
        span,
        {
            name: span["value"].rlike(pattern)
            for name, pattern in public_patterns.items()
        },
    )


def _is_preceded_by(span: Column, cue: str) -> Column:
    """Check whether ``cue`` precedes the span with at most two words in between."""
    return span["before"].rlike(rf"(?iU)\b{cue}(?:\W++\w++){{0,2}}\W*+$")


def _has_personal_cue(span: Column) -> Column:
    return select_by_entity_type(
        span,
        {entity.name: _is_preceded_by(span, entity.cue) for entity in ENTITY_TYPES},
    )


def _has_impersonal_cue(span: Column) -> Column:
    cue = "version release build commit checksum sha md5 isbn doi order invoice tracking licensed"
    return _is_preceded_by(span, _regex_alternation(cue))


def _make_labeler(
    predicate: Callable[[Column], Column], if_true: int, if_false: int = 0
):
    def labeler(span: Column) -> Column:
        return coalesce(
            get(lit([if_false, if_true]), predicate(span).cast("int")), lit(0)
        )

    return labeler


# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain) on a candidate span.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex: well formed": _make_labeler(well_formed, 1, -1),
    "regex: monotonous": _make_labeler(_is_repetitive, -1),
    "gazetteer: known part": _make_labeler(_has_known_part, 1),
    "gazetteer: known as public": _make_labeler(_is_known_public, -1),
    "context: personal cue": _make_labeler(_has_personal_cue, 1),
    "context: impersonal cue": _make_labeler(_has_impersonal_cue, -1),
}


def votes(span: Column) -> Column:
    """Return an array with each labeler's vote on a candidate span."""
    return array(*[labeler(span) for labeler in LABELERS.values()])

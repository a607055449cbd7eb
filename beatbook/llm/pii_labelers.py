"""PII candidate detectors and the three labelers that vote on each candidate.

The regex labeler validates the candidate's format and check digits, the gazetteer labeler looks it up in lists of
known values, and the context labeler checks the preceding words. A vote is true, false, or null to abstain.

Patterns use possessive quantifiers and only match from the start of a character run, which prevents quadratic
backtracking and stack overflows on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alice Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma François Hans Isabel "
    "James Jane Javier Jean Jennifer John José Joseph Juan Julia Karen Klaus Laura Linda Luis Manuel Maria María "
    "Marie Mary Michael Michel Miguel Monika Nathalie Patricia Paul Peter Philippe Pierre Richard Robert Sarah "
    "Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
SURNAMES = (
    "Anderson Becker Bernard Davis Dubois Dupont Durand Fernández Fischer García González Johnson Jones López "
    "Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Smith Taylor "
    "Wagner Weber Williams Wilson"
)
# Honorifics, words that indicate a non-person entity, and street suffixes.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra"
NON_PERSON_WORDS = "Airport Avenue Bank College Company Foundation Hotel Inc Institute License Museum Road Street University"
STREET_SUFFIXES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
# Known prefixes of card numbers, IBANs and access keys.
CARD_ISSUER_PREFIXES = "4 34 35 37 51 52 53 54 55 6011 65"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
# Context words that indicate a non-personal identifier.
SERIAL_CUES = (
    "article build invoice isbn item order release section serial sku tracking version"
)

_DIGIT = "[0-9]"
_NAME_WORD = r"\p{Lu}\p{Ll}++"
_FORMATTED_PHONE = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?: [0-9]{2}){4}"
_CARD_CUES = "amex card carte karte kreditkarte mastercard tarjeta visa"
_PHONE_CUES = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
_SECRET_CUES = "apikey bearer credential key passwd password passwort pwd secret token"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _regex_vote(text: Column, in_favour: str | None, against: str | None) -> Column:
    """Return false if ``against`` matches, true if only ``in_favour`` matches, and null otherwise."""
    cases = [
        when(text.rlike(pattern), vote)
        for pattern, vote in ((against, False), (in_favour, True))
        if pattern
    ]
    return coalesce(*cases, lit(None).cast("boolean"))


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_valid_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    reversed_digits = regexp_extract_all(reverse(match), lit(_DIGIT), 0).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits,
        lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return length(_extract_digits(match)).between(12, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_valid_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_valid_iban(match: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and expect 1 mod 97."""
    rotated = concat(substr(match, lit(5)), left(match, lit(4)))
    values = transform(
        regexp_extract_all(rotated, lit(r"\w"), 0),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _regex_labeler(
    in_favour: str | None = None, against: str | None = None
) -> Callable[[Column], Column]:
    return lambda match: _regex_vote(match, in_favour, against)


@dataclass(frozen=True)
class PiiDetector:
    """Detector for one ``kind`` of PII.

    Candidates are the leftmost matches of ``pattern`` in texts that pass the cheap ``needs`` prefilter.

    ``form`` is the regex labeler. The gazetteer labeler uses the ``known`` (positive) and ``harmless`` (negative)
    patterns. The context labeler looks for ``cues`` (positive) and ``counter_cues`` (negative) before the candidate,
    with at most ``reach`` words in between. Candidates from a ``base`` detector that pass ``form`` are always
    treated as PII, regardless of the other votes.
    """

    kind: str
    needs: str
    pattern: str
    form: Callable[[Column], Column] = _regex_labeler()
    known: str | None = None
    harmless: str | None = None
    cues: str = ""
    counter_cues: str = SERIAL_CUES
    reach: int = 2
    base: bool = False

    def votes(self, match: Column, context: Column) -> Column:
        """Return the votes of the regex, gazetteer and context labelers as an array."""
        cue_pattern, counter_cue_pattern = (
            words
            and rf"(?iu)(?<!\p{{L}}){_any_of(words)}(?:\P{{L}}++\p{{L}}++){{0,{self.reach}}}\P{{L}}*+\z"
            for words in (self.cues, self.counter_cues)
        )
        return array(
            self.form(match),
            _regex_vote(match, self.known, self.harmless),
            _regex_vote(context, cue_pattern, counter_cue_pattern),
        )


PII_DETECTORS = (
    PiiDetector(
        "email",
        needs="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        form=_regex_labeler("@"),
        base=True,
    ),
    PiiDetector(
        "ip",
        needs=_DIGIT,
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        form=_is_valid_ip,
        harmless=r"^(?:0|10|127|192\.168)\.",
        cues="address client host ip server",
        base=True,
    ),
    PiiDetector(
        "card",
        needs=_DIGIT,
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        form=_is_valid_card_number,
        known=rf"^{_any_of(CARD_ISSUER_PREFIXES)}.{{11,20}}$",
        cues=_CARD_CUES,
        base=True,
    ),
    PiiDetector(
        "phone",
        needs=_DIGIT,
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        form=_is_valid_phone,
        cues=_PHONE_CUES,
        base=True,
    ),
    PiiDetector(
        "card",
        needs=_DIGIT,
        pattern=r"(?<!\w)[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)",
        form=_is_valid_card_number,
        known=f"^{_any_of(CARD_ISSUER_PREFIXES)}",
        cues=_CARD_CUES,
    ),
    PiiDetector(
        "phone",
        needs=_DIGIT,
        pattern=rf"(?<![\w.-])(?:{_FORMATTED_PHONE}|\(?[0-9]{{2,12}}+\)?(?:[ /-][0-9]{{2,8}}+){{0,4}})(?!\w)",
        form=_regex_labeler(
            f"^(?:{_FORMATTED_PHONE})$", against=r"^(?:\D*+\d){0,6}$|^\d{4}-\d\d-\d\d$"
        ),
        harmless=r"^\(?8(?:00|66|77|88)\D",
        cues=_PHONE_CUES,
    ),
    PiiDetector(
        "ssn",
        needs=_DIGIT,
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        form=_regex_labeler("^[0-8]", against="^000|^666|-00-|0000$"),
        cues="insurance security ssn tax",
    ),
    PiiDetector(
        "iban",
        needs=_DIGIT,
        pattern=r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        form=_is_valid_iban,
        known=f"^{_any_of(IBAN_COUNTRIES)}",
        cues="account compte cuenta iban konto",
    ),
    PiiDetector(
        "birth_date",
        needs=_DIGIT,
        pattern=r"(?<![\w./-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?!\w)",
        form=_regex_labeler(against=r"^(?!.*(?:19|20)\d\d)"),
        cues="birth birthday born dob geboren nacida nacido naissance né née",
    ),
    PiiDetector(
        "address",
        needs=_DIGIT,
        pattern=rf"(?<![\w.-])[0-9]{{1,5}}(?: {_NAME_WORD}){{2,4}}",
        known=rf" {_any_of(STREET_SUFFIXES)}\b",
        cues="address lives resides",
    ),
    PiiDetector(
        "secret",
        needs="[0-9]|IA[A-Z]{16}",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|A[KS]IA)[\w-]{16,}+",
        form=_regex_labeler(
            r"^A[KS]IA[A-Z0-9]{16}$|^gh[po]_\w{36}$", against=r"^[0-9_-]++$"
        ),
        known=f"^{_any_of(KEY_PREFIXES)}",
        harmless="(?i)placeholder|xxxxxx",
        cues=_SECRET_CUES,
        counter_cues="checksum commit digest hash md revision sha uuid",
    ),
    PiiDetector(
        "secret",
        needs="[=:]",
        pattern=r"""(?<=[=:"' ])(?<=(?i:password|passwd|passwort|pwd)["']? ?[=:] ?["']?)[^\s"']{6,}+""",
        form=_regex_labeler(r"^(?=.*\d).*\p{L}", against=r"^[$<\[{*]"),
        harmless="(?i)^(?:changeme|optional|password|required|string)",
        cues=_SECRET_CUES,
    ),
    PiiDetector(
        "name",
        needs=r"\p{Lu}",
        pattern=(
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of(TITLES)} )(?:(?<=\b{_any_of(TITLES)}\.? ){_NAME_WORD}"
            rf"(?: {_NAME_WORD})?|(?={_NAME_WORD} \p{{Lu}})(?:(?:{_any_of(GIVEN_NAMES)} ){{1,2}}{_NAME_WORD}"
            rf"|{_NAME_WORD} (?!{_any_of(GIVEN_NAMES)} \p{{Lu}}|{_any_of(TITLES)}\b){_NAME_WORD}))"
        ),
        form=_regex_labeler(against=r"^(\S++) \1$"),
        known=f"^{_any_of(GIVEN_NAMES)} | {_any_of(SURNAMES)}$",
        harmless=rf"\b{_any_of(NON_PERSON_WORDS)}\b",
        cues=rf"{TITLES} name name\sis regards sincerely",
        counter_cues="",
        reach=0,
    ),
)

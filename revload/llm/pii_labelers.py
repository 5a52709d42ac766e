"""Candidate patterns and labeling functions for each kind of PII.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear in time
and avoid stack overflows, even on a megabyte of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Test = Callable[[Column], Column]

LABELERS = ("shape", "checksum", "gazetteer", "stoplist", "cue", "counter_cue")

# Common given names and surnames of English-, German-, French- and Spanish-speaking countries.
GIVEN_NAMES = """
    james john robert michael william david richard joseph thomas charles daniel peter paul mary
    patricia jennifer linda elizabeth barbara susan sarah jane emma alice anna hans klaus jürgen
    stefan andreas ursula monika petra sabine jean pierre michel philippe françois marie sophie
    isabelle nathalie josé antonio manuel juan carlos javier maría maria carmen lucía laura
"""
SURNAMES = """
    smith johnson williams jones miller davis wilson taylor anderson müller schmidt schneider
    fischer weber meyer wagner martin bernard dubois durand moreau dupont garcía rodríguez
    gonzález fernández lópez martínez sánchez pérez
"""
# Capitalised words that indicate a location, organisation or title, plus some function words.
NAME_STOPWORDS = """
    the of and in is it to for with this that new united north south east west saint san santa
    street avenue road university institute company bank church hotel license public general
"""
# Placeholder values used for secrets in documentation and templates.
PLACEHOLDERS = (
    "password changeme example placeholder redacted required optional your xxxxxxxx"
)
# Context words indicating that the following number or name is not PII.
COUNTER_CUES = (
    "version release build isbn issn doi sku order invoice serial model ticket figure"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. A labeler whose field is unset abstains.

    ``pattern`` extracts candidates from texts that match the cheaper ``hint`` prefilter. A kind
    with a ``rule`` is a base kind: candidates that pass are accepted regardless of votes, and the
    rest are dropped. The regex labelers are ``shape``, a strict format that votes positive, and
    ``checksum``, which votes positive or negative. ``gazetteer`` votes positive and ``stoplist``
    negative. In the candidate's left context, ``cue`` votes positive and ``COUNTER_CUES`` negative.
    """

    name: str
    pattern: str
    hint: str = "[0-9]"
    rule: Test | None = None
    shape: str | None = None
    checksum: Test | None = None
    gazetteer: str | None = None
    stoplist: str | None = None
    cue: str | None = None

    def votes(self, value: Column, context: Column) -> Column:
        """Return a candidate's votes in ``LABELERS`` order: 1 positive, -1 negative, 0 abstain."""

        def vote_on_match(pattern: str | None, text: Column) -> Column:
            return text.rlike(pattern).cast("int") if pattern else F.lit(0)

        return F.array(
            vote_on_match(self.shape, value),
            2 * self.checksum(value).cast("int") - 1 if self.checksum else F.lit(0),
            vote_on_match(self.gazetteer, value),
            -vote_on_match(self.stoplist, value),
            vote_on_match(self.cue, context),
            -vote_on_match(
                _preceding_cue_pattern(COUNTER_CUES, words_between=1), context
            ),
        )


def _any_word_pattern(words: str) -> str:
    return rf"(?iU)\b(?:{'|'.join(words.split())})\b"


def _preceding_cue_pattern(words: str, words_between: int = 3) -> str:
    return rf"{_any_word_pattern(words)}(?:\W++\w++){{0,{words_between}}}\W*+\z"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        return (
            F.when(pos % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.reverse(_extract_digits(value)), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME = r"\p{Lu}\p{Ll}{1,30}+"
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Dear"
)
_TOP_LEVEL_DOMAINS = r"(?i)\b(?:com|org|net|edu|gov|io|uk|de|fr|es)\z"
_CARD_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|62|65)"
_KEY_PREFIXES = "(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abp]-|sk_live_)"
_SECRET_NAMES = "(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
_MAIL_CUE = _preceding_cue_pattern("email mail contact write courriel correo")
_PHONE_CUE = _preceding_cue_pattern(
    "phone tel call mobile fax telefon téléphone teléfono"
)
_CARD_CUE = _preceding_cue_pattern("card visa mastercard amex karte carte tarjeta")

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        rule=lambda value: F.lit(True),
        shape=r"^[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}\z",
        gazetteer=_TOP_LEVEL_DOMAINS,
        cue=_MAIL_CUE,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        rule=lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}\z"),
        shape=r"^[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}\z",
        stoplist=r"^(?:0|127|255)\.",
        cue=_preceding_cue_pattern("ip address host server client"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        rule=lambda value: (F.size(_extract_digits(value)) <= 19) & _passes_luhn(value),
        checksum=_passes_luhn,
        gazetteer=_CARD_ISSUERS,
        cue=_CARD_CUE,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        rule=lambda value: F.size(_extract_digits(value)).between(8, 15),
        shape=r"^\+[1-9][0-9]{0,2}[\x20.-]",
        gazetteer=r"^\+(?:1|3[1-49]|4[1349]|52|55|61|81|86|91)",
        cue=_PHONE_CUE,
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.])[\w.]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z]{2,24}+){1,4}+",
        hint=r"[\[(]at[\])]",
        gazetteer=_TOP_LEVEL_DOMAINS,
        cue=_MAIL_CUE,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[\x20./-])"
        r"[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![\w-])",
        shape=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}\z",
        cue=_PHONE_CUE,
    ),
    PiiKind(
        "account_number",
        r"(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5}"
        r"|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![\w-])",
        checksum=lambda value: _passes_luhn(value) & value.rlike(_CARD_ISSUERS),
        cue=_CARD_CUE,
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        checksum=_passes_mod_97,
        cue=_preceding_cue_pattern("iban account konto compte cuenta"),
    ),
    PiiKind(
        "national_id",
        r"(?<![\w.-])[0-9]{3}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        shape="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        cue=_preceding_cue_pattern("ssn security passport taxpayer"),
    ),
    PiiKind(
        "birth_date",
        r"\b(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
        r"|[0-3]?[0-9][./][0-3]?[0-9][./][12][0-9]{3})\b",
        cue=_preceding_cue_pattern(
            "born birth birthday dob geboren né née nacido nacida", words_between=2
        ),
    ),
    PiiKind(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_NAME}){{2,4}}+",
        gazetteer=_any_word_pattern("street avenue road lane drive boulevard") + r"\z",
        cue=_preceding_cue_pattern("address lives resides", words_between=2),
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{'|'.join(_TITLES.split())}) )"
        rf"{_NAME}(?: \p{{Lu}}\.)? {_NAME}(?:-{_NAME})?(?!\p{{L}})",
        hint=r"\p{Lu}",
        gazetteer=rf"^{_any_word_pattern(GIVEN_NAMES)}|{_any_word_pattern(SURNAMES)}\z",
        stoplist=rf"^(\S+) \1\z|{_any_word_pattern(NAME_STOPWORDS)}",
        cue=rf"(?U)\b(?:{'|'.join(_TITLES.split())}|[Nn]ame(?: is|:)|[Ss]igned by)\.? \z",
    ),
    PiiKind(
        "secret",
        rf"\b{_KEY_PREFIXES}[\w-]{{16,}}+"
        rf"|(?<=[:=\x20\"'])(?<=[:=] ?[\"']?)(?<={_SECRET_NAMES}[\"']? ?[:=] ?[\"']?)"
        r"[^\s\"',;\[(]{8,}+(?!\()",
        hint="[-_:=]|A[KSI]",
        shape=r"^(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z]).{16}",
        gazetteer=f"^{_KEY_PREFIXES}",
        stoplist=rf"^[$<{{*]|{_any_word_pattern(PLACEHOLDERS)}",
        cue=rf"{_SECRET_NAMES}\W*+\z",
    ),
)

BASE_KINDS = tuple(kind.name for kind in KINDS if kind.rule)

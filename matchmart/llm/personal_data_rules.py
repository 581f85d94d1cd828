"""Candidate patterns, validators and weak-supervision labelers for PII detection.

The patterns use possessive quantifiers and restrict where a match can start, to avoid quadratic
runtime and deep recursion on very long runs of letters or digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.llm.expressions import let

# Matches of these kinds are always reported if they pass :func:`is_valid_match`.
VALIDATED_KINDS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Sir|Dear|Herr|Frau|Madame|Monsieur|Señor|Señora"
_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("at", "dot"))

# These kinds match from the start of a word and are reported if the classifier accepts them.
LEARNED_KINDS = {
    "contact": rf"[\w.+-]{{1,64}}+(?:{_AT}[\w-]++(?:{_DOT}[\w-]++)++| ?[\[(]at[\])] ?[\w.-]*\w)",
    "address": r"[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,3}+",
    "secret": r"(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w{8,}+",
    "number": r"[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
    "name": rf"(?=\p{{Lu}})(?!(?:{_TITLES}) )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+",
}

# Typical formats of PII and of non-PII numbers.
_PII_FORMATS = (
    rf"(?:@|{_AT})[\w-]++(?:\.|{_DOT})\w",
    r"\b[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
    r"^\+[0-9][0-9 ().-]{8,}+$",
    r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    r"\b(?:[0-9]{4}[ -]?){3}[0-9]{2,7}\b",
    r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b",
    r"^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$",
    r"^(?=[0-9_]*+[A-Za-z])\w{20,}+$",
)
_NON_PII_FORMATS = (
    r"^[12][0-9]{3}[.-][01]?[0-9][.-][0-3]?[0-9](?: [0-9]{1,2})?$",
    r"^[0-3]?[0-9][.-][0-3]?[0-9][.-][12][0-9]{3}$",
    r"^\(?(?:1[5-9]|20)[0-9]{2}(?:[ -](?:1[5-9]|20)[0-9]{2})++$",
    r"^97[89](?:-?[0-9]){10}$",
    r"^[0-9]++\.[0-9]++$",
    r"^[0-9]{1,3}(?:[ .]?000)++$",
)

# The PII gazetteer covers common given names, street types, email providers, and key and card
# prefixes. The public gazetteer covers organisation and place terms, and non-identifying values.
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrea|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena"
    "|Elizabeth|Emily|Emma|Fatima|Hans|Isabel|James|Jane|Jean|Jennifer|John|José|Joseph|Juan"
    "|Julia|Klaus|Laura|Linda|Lucas|Luis|Maria|María|Marie|Mark|Mary|Michael|Mohammed|Nathalie"
    "|Olivia|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas"
    "|Ursula|Wei|William|Wolfgang|Yuki"
)
_PII_GAZETTEER = (
    rf"(?:^| )(?:{_GIVEN_NAMES}) \p{{Lu}}",
    r"^[0-9].* (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court)\b",
    r"(?i:\b(?:gmail|yahoo|hotmail|outlook|icloud|gmx|protonmail)\b)",
    r"^(?:AKIA|ASIA|AIza|ghp_|gho_|sk_live_|hf_)",
    r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[ -]?[0-9]){13,14}$",
)
_PUBLIC_GAZETTEER = (
    r"\b(?:Inc|Ltd|Company|University|Institute|Foundation|Museum|Hospital|Airport|Bank|Church"
    r"|City|River|Park|Public|License|Prize|United|States)\b",
    r"^(?:127\.0\.0\.1|0\.0\.0\.0|255\.255\.255\.[0-9]+)$",
    r"^(?:noreply|no-reply|info|support|webmaster)\b",
    r"^[0xX ().-]++$",
)

# Context keywords that typically precede PII, and those that precede false positives.
_PII_CUES = (
    f"{_TITLES}|name|signed|regards|sincerely|e-?mail|contact|phone|tel|mobile|fax|call|card|visa"
    "|account|iban|ssn|passport|ip|address|lives|password|passwd|pwd|secret|token|key"
)
_NON_PII_CUES = (
    "version|release|build|commit|revision|checksum|hash|sha1|sha256|md5|isbn|issn|doi|order"
    "|invoice|ticket|serial|model|part|page|section|total|price|population"
)


def is_valid_match(kind: Column, value: Column) -> Column:
    """Validate a match by octet range, digit count or Luhn checksum, depending on its kind."""
    digits = F.regexp_extract_all(value, F.lit("[0-9]"), 0)
    octets_in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        F.when(kind == "ip", octets_in_range)
        .when(
            kind == "card",
            let(digits, lambda d: F.size(d).between(14, 19) & _passes_luhn(d)),
        )
        .when(kind == "phone", F.size(digits).between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def compute_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.reverse(digits), compute_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


LABELERS = (
    "check",
    "layout",
    "harmless_layout",
    "gazetteer",
    "public",
    "cue",
    "harmless_cue",
)


def votes(value: Column, context: Column, validated: Column) -> Column:
    """Return one vote per labeler in :data:`LABELERS`: 1 for PII, -1 for non-PII, 0 to abstain."""

    def follows_cue(cues: str) -> Column:
        filler = r"(?:\W++(?:is|at|me|us|on|no|nr|number|id))*+"
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues}){filler}[^\p{{L}}\p{{N}}]{{1,5}}\z"
        )

    labeling_rules = (
        (validated, 1),
        (value.rlike("|".join(_PII_FORMATS)), 1),
        (value.rlike("|".join(_NON_PII_FORMATS)), -1),
        (value.rlike("|".join(_PII_GAZETTEER)), 1),
        (value.rlike("|".join(_PUBLIC_GAZETTEER)), -1),
        (follows_cue(_PII_CUES), 1),
        (follows_cue(_NON_PII_CUES), -1),
    )
    return F.array(
        *(F.when(condition, vote).otherwise(0) for condition, vote in labeling_rules)
    )

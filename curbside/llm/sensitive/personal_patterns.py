"""Regexes, validators and alternative formats for each type of personal data (PII)."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from random import Random

import pyarrow as pa
import regex

from curbside.llm.sensitive.spans import Span, rows_matching


@dataclass(frozen=True)
class EntityType:
    name: str
    pattern: str  # regex for the standard format
    trace: str  # RE2 prefilter that every match must contain
    is_valid: Callable[[str], bool]  # validates a regex match
    is_plausible: Callable[[str], bool]  # validates a span in any format
    respell: Callable[
        [str, Random], str
    ]  # converts the standard format to an alternative one
    passes_checksum: Callable[[str], bool] = bool


def pattern_spans(texts: pa.Array, checksums: bool = True) -> list[list[Span]]:
    """Return each text's valid leftmost matches per entity type, ordered by type, then start."""
    spans = [[] for _ in range(len(texts))]
    # Searching for all prefilters at once costs no more than searching for one.
    rows = rows_matching(
        texts, "|".join(entity_type.trace for entity_type in ENTITY_TYPES.values())
    )
    candidates = texts.take(pa.array(rows, pa.int64()))
    for entity_type in ENTITY_TYPES.values():
        for i in rows_matching(candidates, entity_type.trace):
            spans[rows[i]] += [
                Span(entity_type.name, *match.span())
                for match in regex.finditer(entity_type.pattern, candidates[i].as_py())
                if entity_type.is_valid(match[0])
                and (not checksums or entity_type.passes_checksum(match[0]))
            ]
    return spans


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_email_address(text: str) -> bool:
    return bool(
        re.search(r"\w\W*(@|\bat\b)", text) and re.search(r"(\.|\bdot\b)\W*\w+$", text)
    )


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", text)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _passes_luhn(text: str) -> bool:
    """Check that the digit sum ends in 0 after doubling every second digit from the right."""
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return checksum % 10 == 0


def _obfuscate_email_address(address: str, random: Random) -> str:
    user, _, domain = address.partition("@")
    at, dot = random.choice(
        [(" [at] ", " [dot] "), ("(at)", "(dot)"), ("[at]", "."), (" @ ", ".")]
    )
    return user + at + domain.replace(".", dot)


def _defang_ip_address(address: str, random: Random) -> str:
    return address.replace(".", random.choice(["[.]", "(.)"]))


def _format_card_number(number: str, random: Random) -> str:
    return random.choice(" -./").join(re.findall(".{1,4}", _extract_digits(number)))


def _format_national_phone_number(number: str, random: Random) -> str:
    digits = _extract_digits(number)[-10:]
    template = random.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}"])
    return template.format(digits[:-7], digits[-7:-4], digits[-4:])


# A match that fails at the start of a character run also fails within it. The first two patterns
# skip those retries, which keeps them linear on very long runs without changing what they match.
# No pattern starts with a lookbehind, since it would be evaluated at every position in the text.
ENTITY_TYPES = {
    entity_type.name: entity_type
    for entity_type in (
        EntityType(
            "email",
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
            trace="@",
            is_valid=bool,
            is_plausible=_is_email_address,
            respell=_obfuscate_email_address,
        ),
        EntityType(
            "ip",
            r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
            trace=r"[0-9]\.[0-9]",
            is_valid=_is_ip_address,
            is_plausible=_is_ip_address,
            respell=_defang_ip_address,
        ),
        EntityType(
            "card",
            r"[0-9](?:[ -]?[0-9])+",
            trace="[0-9]([ -]?[0-9]){15}",
            is_valid=lambda text: 16 <= len(_extract_digits(text)) <= 19,
            is_plausible=lambda text: 13 <= len(_extract_digits(text)) <= 19,
            respell=_format_card_number,
            passes_checksum=_passes_luhn,
        ),
        EntityType(
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            trace=r"\+[0-9]",
            is_valid=lambda text: 8 <= len(_extract_digits(text)) <= 15,
            is_plausible=lambda text: 10 <= len(_extract_digits(text)) <= 15
            and not text.isalnum(),
            respell=_format_national_phone_number,
        ),
    )
}

"""Regex rules for detecting credentials."""

import hashlib
import re
from dataclasses import dataclass

from curbside.llm.sensitive.spans import Span


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    The pattern must be valid in both Python and RE2, so it cannot use lookahead or lookbehind.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The kind plus a hash of the rule definition, so edits need no manual version bump."""
        definition = repr((self.pattern, self.group, self.min_length)).encode()
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:12]}"

    def find(self, text: str) -> list[Span]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        valid_matches = (
            match for match in matches if len(match[self.group]) >= self.min_length
        )
        return [Span(self.kind, *match.span()) for match in valid_matches]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Credentials with a documented prefix or format.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("jwt", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_password", r"://[\w.%+-]{1,64}:[\w.%+~!$&*=-]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

"""Score the reuse restrictions of licences and SPDX expressions such as ``MIT OR (GPL-2.0 WITH x)``."""

import re
from collections.abc import Sequence

# Scores from 0 (no conditions) to 1 (no reuse), keyed by lowercase SPDX identifier. A family covers all its versions.
RESTRICTION_SCORES = {
    **dict.fromkeys(["cc0", "unlicense", "0bsd", "public-domain"], 0.0),
    **dict.fromkeys(["mit", "isc", "bsd", "zlib", "bsl", "apache", "python"], 0.1),
    "cc-by": 0.2,
    **dict.fromkeys(["mpl", "epl", "cddl", "lgpl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "eupl", "cc-by-sa"], 0.6),
    "agpl": 0.7,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd", "busl", "sspl"], 0.9),
    "reserved": 1.0,
}
# Score unknown licences conservatively because their terms have not been reviewed.
UNKNOWN_RESTRICTION_SCORE = 0.8
# A licence exception only grants extra permissions, so it lowers the score.
EXCEPTION_SCORE_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


def restriction_score(licence: str) -> float:
    """Return the restriction score of the longest licence family prefix that matches the identifier."""
    families = [
        family
        for family in RESTRICTION_SCORES
        if f"{licence.rstrip('+')}-".startswith(f"{family}-")
    ]
    return (
        RESTRICTION_SCORES[max(families, key=len)]
        if families
        else UNKNOWN_RESTRICTION_SCORE
    )


def to_postfix(line: str) -> list[str] | None:
    """Convert the SPDX expression at the start of a lowercase line to postfix, or return None if malformed.

    Uses the shunting-yard algorithm with precedence WITH > AND > OR. Parsing stops at the first token that
    cannot continue the expression, so trailing prose or a closing comment marker is allowed.
    """
    output = []
    operator_stack = []
    expects_operand = True
    depth = 0
    for token in (match[0] for match in _TOKEN.finditer(line)):
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand:
            if token in _PRECEDENCE or not (token.isascii() and token[0].isalnum()):
                return None
            output.append(token)
            expects_operand = False
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    return None if expects_operand or depth else output + operator_stack[::-1]


def evaluate(postfix: Sequence[str]) -> tuple[float, set[str]]:
    """Return an expression's restriction score and identifiers. OR takes the lower score and AND the higher."""
    stack = []
    for token in postfix:
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(
                {
                    "or": min(left, right),
                    "and": max(left, right),
                    "with": left * EXCEPTION_SCORE_FACTOR,
                }[token]
            )
        else:
            stack.append(restriction_score(token))
    return stack.pop(), set(postfix) - set(_PRECEDENCE)

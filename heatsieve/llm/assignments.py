"""A lexer for assignment syntax common to source code and configuration files.

It anchors on each assignment operator instead of parsing from the start of the text, so it also
works on prose, code fragments and unknown languages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

_TARGET = re.compile(
    r"""
      (?<![\w.-]) -{0,2} (?P<name> [A-Za-z_][\w.-]*+ ) ["']? \]? [ \t]*+
      (?: := | =>
        | (?: :[ \t]*+[\w.&\[\]<>]++[ \t]++ )? =(?!=)     # with or without a declared type
        | :(?!:|//)
      ) [ \t]*+
    | < (?P<element> [A-Za-z_][\w.-]*+ ) >
    """,
    re.VERBOSE,
)
_LITERAL = re.compile(
    r"""
      [bfruBFRU@]{0,2} (?P<fence> "{3} | '{3} ) (?P<block> (?s:.*?) ) (?P=fence)
    | [bfruBFRU@]{0,2} (?P<quote> ["'`] ) (?P<string> (?: \\. | (?!(?P=quote)). )*+ ) (?P=quote)
    | (?P<bare> (?: \$\{[\w.]+\} | %\(\w+\)s | [^\s"'`,;:=&(){}\[\]<>] )++ =*+ ) (?![(\[])
    """,
    re.VERBOSE,
)
_VARIABLE = re.compile(r"\$?([A-Za-z_][\w.]*+)(?=[\s+,;)}\]]|$)")
_INTERPOLATION = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)|%\((\w+)\)s")
_CONCATENATION = re.compile(r"[ \t]*+(?:\+|\|\|)\s*+|[ \t]++\.[ \t]++")


@dataclass(eq=False)
class Assignment:
    """An assignment of a constant value to a name.

    The value consists of `literals`, which are spans of the text, and the values of the earlier
    assignments referenced in `sources`. `characters` holds the character counts of the full value.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)
    characters: Counter = field(default_factory=Counter)
    quoted: bool = False


def lex_assignments(text: str) -> list[Assignment]:
    """Extract assignments in order, resolving each variable to its most recent assignment."""
    if not any(operator in text for operator in "=:<"):
        return []
    assignments, scope = [], {}
    for target in _TARGET.finditer(text):
        assignment = Assignment(target[target.lastgroup])
        position = target.end()
        while (end := _parse_operand(text, position, assignment, scope)) is not None:
            if not (concat_match := _CONCATENATION.match(text, end)):
                break
            position = concat_match.end()
        assignments.append(assignment)
        scope[assignment.name] = assignment
    return assignments


def _parse_operand(
    text: str, position: int, assignment: Assignment, scope: dict[str, Assignment]
) -> int | None:
    """Add the operand at `position` to the assignment; return its end offset, or None if absent."""

    def add_literal(start: int, end: int) -> None:
        if start < end:
            assignment.literals.append((start, end))
            assignment.characters.update(text[start:end])

    def add_source(source: Assignment) -> None:
        assignment.sources.append(source)
        assignment.characters.update(source.characters)
        assignment.quoted |= source.quoted

    if (variable := _VARIABLE.match(text, position)) and variable[1] in scope:
        add_source(scope[variable[1]])
        return variable.end()
    if not (literal := _LITERAL.match(text, position)):
        return None
    assignment.quoted |= literal.lastgroup != "bare"
    start, end = literal.span(literal.lastgroup)
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        if source := scope.get(placeholder[placeholder.lastindex]):
            add_literal(start, placeholder.start())
            add_source(source)
            start = placeholder.end()
    add_literal(start, end)
    return literal.end()

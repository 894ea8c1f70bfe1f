"""Forms of personal data against plain regular expressions. All data are made up."""

from __future__ import annotations

import random
import re

from tallyrate.llm.personal_data import find_personal_data


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m)]


def test_equals_regular_expressions():
    draw = random.Random(8)
    parts = ["a@b.c", "@", ".", "..", "-", " ", "+", "1", "12", "255", "256", "0001", "4111 1111 1111 1111", "4111-1111", "é", "x", "+1 (555) 010-9999", "10.0.0.1", "%", "\n", "_", "(", "@x.y"]
    found = 0
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 14)))
        assert find_personal_data(text) == plain(text), text
        found += len(plain(text))
    assert found > 10_000

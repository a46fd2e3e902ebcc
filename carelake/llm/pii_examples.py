"""A small labelled table of written contact and payment data, made by rule.

Every text puts one or two pieces of data, in the forms people write them, between
other words; some texts hold numbers that are no personal data.  All names, numbers
and addresses are made up.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Written forms: # is a digit, N a number up to 255, a a word.
FORMS = {
    "email": ["a@a.com", "a.a@a.org", "a.##@a#.a.com", "a_a@a.de", "a @ a.com", "a @a.net", "a@ a.fr", "a@a", "a##@a"],
    "ip": ["N.N.N.N", "N.N.N.N", "N. N. N. N", "N .N .N .N"],
    "card": ["################", "#### #### #### ####", "####-####-####-####", "####.####.####.####", "#### ###### #####"],
    "phone": [
        "+# (###) ###-####", "+# (###) ###-####", "(###) ###-####", "###-###-####", "### ### ####", "###.###.####",
        "+## ### #######", "+###########", "0## #######", "0### / ######", "(0##) ### ## ##", "00## ## ########",
    ],
}
OTHER_FORMS = [
    "#", "##", "####", "#.#", "#.#.#", "##:##", "####-##-##", "##/##/####", "##.##.####", "#,###", "$##.##", "##%",
    "#,###,###", "978-#-##-######-#", "######", "########", "v#.##", "@a", "#a", "a#a##a#a", "##a#a##a###a", "a=##a#a##a#",
    "AKIA#A##A#", "#-#", "## ##", "#### ####", "N.N", "§ ##", "#.", "a #.#.",
]
WORDS_BEFORE = {
    "email": ["mail", "e-mail:", "write to", "contact"], "ip": ["ip", "host", "server", "from"],
    "card": ["card", "card:", "visa", "paid with"], "phone": ["call", "tel.", "phone:", "fax", "mobile", "Tel.:"],
    None: ["order", "version", "page", "on", "no.", "isbn", "at", "chapter"],
}
ALPHABET = "abcdefghijklmnopqrstuvwxyzäéñ"


def luhn_valid(digits: str) -> bool:
    """Whether the last digit of a card number matches the others."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _word(rng: random.Random) -> str:
    word = "".join(rng.choices(ALPHABET, k=rng.randint(2, 9)))
    return word.capitalize() if rng.random() < 0.15 else word


def _written(form: str, kind: str | None, rng: random.Random) -> str:
    """A form with its digits, numbers and words filled in; card numbers get a valid last digit."""
    parts = {"#": lambda: str(rng.randint(0, 9)), "N": lambda: str(rng.randint(0, 255)),
             "a": lambda: "".join(rng.choices(ALPHABET[:26], k=rng.randint(2, 8)))}
    text = "".join(parts.get(c, lambda c=c: c)() for c in form.replace("com", "\0").replace("org", "\1")
                   .replace("net", "\2").replace("de", "\3").replace("fr", "\4"))
    for mark, name in zip("\0\1\2\3\4", ("com", "org", "net", "de", "fr")):
        text = text.replace(mark, name)
    if kind == "card":
        text = next(t for t in (text[:-1] + str(d) for d in range(10)) if luhn_valid("".join(filter(str.isdigit, t))))
    return text


def examples(n: int = 2_000, seed: int = 0) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """``n`` texts with their spans: kind, start and end in characters."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        text, spans = " ".join(_word(rng) for _ in range(rng.randint(0, 3))), []
        for _ in range(rng.choice((1, 1, 2, 3))):
            kind = rng.choice((*FORMS, None, None))
            if rng.random() < 0.4:
                text += " " + rng.choice(WORDS_BEFORE[kind])
            piece = _written(rng.choice(FORMS[kind] if kind else OTHER_FORMS), kind, rng)
            text = f"{text} " if text else ""
            if kind:
                spans.append((kind, len(text), len(text) + len(piece)))
            text += piece + rng.choice(("", "", "", ".", ","))
            text += "".join(f" {_word(rng)}" for _ in range(rng.choice((0, 1, 3))))
        out.append((text, spans))
    return out


def labelled_examples(spark: SparkSession, n: int = 2_000, seed: int = 0) -> DataFrame:
    """The examples as a table."""
    return spark.createDataFrame(examples(n, seed), SCHEMA)

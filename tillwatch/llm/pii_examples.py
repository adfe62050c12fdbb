"""Generate labelled training examples for the PII tagger. All words and values are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from tillwatch.llm.pii_patterns import Span

# Character sets for placeholders such as {d3} or {h16-40}. In addition, {w} is a random word and
# {r3-9} is a single repeated letter.
ALPHABETS = {
    "d": string.digits,
    "n": "123456789",
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "a": string.ascii_letters,
    "u": string.ascii_uppercase + string.digits,
    "k": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}

# Common formats for each PII kind. If a template has guillemets, only the enclosed part is labelled.
PII_TEMPLATES = {
    "email": [
        "{w}@{w}.{l2-3}",
        "{w}.{w}@{w}.{l2-3}",
        "{w}.{d1-4}@{w}{d1}.{w}.{l3}",
        "{w}_{w}{d2}@{w}-{w}.{l2}",
        "{w}[at]{w}.{l2-3}",
        "{w}.{w}[at]{w}[dot]{l3}",
    ],
    "ip": ["{n1}{d0-2}.{d1-3}.{d1-3}.{d1-3}"],
    "card": [
        "{n1}{d15}",
        "{n1}{d14-15}",
        "{d4}-{d4}-{d4}-{d4}",
        "card: «{d4} {d4} {d4} {d4}»",
    ],
    "phone": [
        "+{n1} ({d3}) {d3}-{d4}",
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
        "+{n2} {d2-3} {d3-4} {d4}",
        "+{n1}{d9-11}",
        "+{n1}-{d3}-{d3}-{d4}",
        "tel: «{d3}-{d4}»",
    ],
    "ssn": ["{d3}-{d2}-{d4}"],
    "secret": [
        "password=«{h12-32}»",
        "password: «{m3-9}{d1}{m4-9}»",
        'token = "«{h24-48}»"',
        '{w} = "«{h24-48}»"',
        "{w}_key=«{m20-40}»",
        "AKIA{k16}",
        "AKIA{u16}",
        "ghp_{m36}",
        "sk-{m24-40}",
        "sk-{a24-40}",
        "password=«{m4-20}»",
        "password=«{l6-16}»",
        "password: «{m4-20}»",
    ],
}

# Hard negatives: technical-looking strings that are not PII.
NON_PII_TEMPLATES = [
    "{d1-5}",
    "{d1-4}.",
    "{d1-2}.{d1-2}",
    "{d1}.{d1}.",
    "v{d1}.{d1-2}.{d1}",
    "{d1-3},{d3}",
    "{d2}%",
    "${d1-3}.{d2}",
    "20{d2}-0{n1}-1{d1}",
    "{d1-2}/{d2}/{d4}",
    "{d2}:{d2}",
    "19{d2}-20{d2}",
    "({d4})",
    "[{d1-2}]",
    "{w}{d1-2}",
    "{u2-5}",
    "{w}-{w}",
    "{w}.{l3}",
    "https://{w}.{l3}/{w}",
    "@{w}",
    "{w}={w}",
    "{w} = {d1-3}",
    '{w} = "{w}"',
    "password",
    "token",
    "{w}_{w}",
    "{w}'s",
    '"{w} {w}"',
    "{r3-30}",
    "{r30-200}",
]

# Long numeric hard negatives: lists, amounts, decimals, ISBNs, timestamps and versions.
NON_PII_NUMBER_TEMPLATES = [
    "{d3-4} {d4} {d4} {d4}",
    "{d1-4} {d1-4} {d1-5}",
    "{d2-4}, {d2-4}, {d3-4}",
    "{n1}{d4-10}",
    "#{d5-9}",
    "{n1}{d0-2},{d3},{d3}",
    "{n1},{d3},{d3},{d3}",
    "{n1}{d0-2} {d3} {d3}",
    "{n1} {d3} {d3} {d3}",
    "{d1-3}.{d4-9}",
    "{d1}.{d10-17}",
    "-{d1-3}.{d4-7}",
    "{d1}.{d2-5}e-{d1-2}",
    "{d1}.{d1-2}.{d1-5}",
    "978-{d1}-{d2}-{d6}-{d1}",
    "978-{d1}-{d3}-{d5}-{d1}",
    "979-{d1}-{d4}-{d4}-{d1}",
    "{d1}-{d3}-{d5}-{d1}",
    "20{d2}-0{n1}-{d2}T{d2}:{d2}:{d2}Z",
    "19{d2}-1{d1}-{d2} {d2}:{d2}:{d2}",
    "{d2}.{d2}.20{d2}",
    "{d3}-{d3}",
]

_PLACEHOLDER = re.compile(r"\{(\w)(\d*)-?(\d*)\}")
_VOWELS = "aaeeeiiou"
_CONSONANTS = "bccddffghhjkllmnnpqrrssttvwxyz"


def _random_word(rng: random.Random, accents: str = "") -> str:
    length = rng.choice([1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 12, rng.randint(13, 28)])
    letters = 3 * _VOWELS + _CONSONANTS + accents
    return "".join(rng.choices(letters, k=length))


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        kind, min_length, max_length = placeholder.groups()
        if kind == "w":
            return _random_word(rng)[:12]
        alphabet = (
            rng.choice(string.ascii_lowercase) if kind == "r" else ALPHABETS[kind]
        )
        return "".join(
            rng.choices(
                alphabet, k=rng.randint(int(min_length), int(max_length or min_length))
            )
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with their (start, end, kind) spans. Some are uppercased or have punctuation noise."""
    rng = random.Random(seed)
    for _ in range(count):
        accents = rng.choice(["", "", "éèçñöß" * 2])
        noise_chars = rng.choices(string.punctuation, k=3) if rng.random() < 0.2 else []
        is_uppercase = rng.random() < 0.12
        text, spans = "", []
        for _ in range(40):
            draw, kind = rng.random(), None
            if draw < 0.1:
                kind = rng.choice([*PII_TEMPLATES, "secret", "secret", "phone"])
                word = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            elif draw < 0.2:
                word = _fill_template(rng.choice(NON_PII_TEMPLATES), rng)
            elif draw < 0.26:
                word = _fill_template(rng.choice(NON_PII_NUMBER_TEMPLATES), rng)
            else:
                word = _random_word(rng, accents)
                word = rng.choices([word, word.capitalize(), word.upper()], [30, 8, 1])[
                    0
                ]
            if kind:
                prefix, value, suffix = (
                    re.split("[«»]", word) if "«" in word else ("", word, "")
                )
                spans.append((len(text + prefix), len(text + prefix + value), kind))
                word = prefix + value + suffix
            text += word.upper() if is_uppercase else word
            text += rng.choices(["", ",", ".", "?", ":"], [50, 5, 8, 1, 1])[0]
            if noise_chars:
                text += rng.choice(["", "", " "]) + rng.choice(
                    noise_chars
                ) * rng.randint(1, 3)
            text += rng.choices(" \n", [12, 1])[0]
        yield text, spans

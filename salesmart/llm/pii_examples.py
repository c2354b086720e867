"""Synthetic training examples for the PII tagger, for use with unlabelled corpora.

Synthetic names and numbers are injected into corpus excerpts, once after a context cue and again
without one. Hard negatives (non-PII values that resemble PII) are injected the same way, so only
the cue, the word shape or another mention can distinguish the two.
"""

import string
from random import Random

from salesmart.llm.pii_patterns import Span

# Context cues that precede each PII kind. The None key is for hard negatives.
_CUES = {
    "name": (
        "Mr.|Mrs.|Ms.|Mr|Dr.|Prof.|Dear|my name is|My name is|Name:|signed by|Regards,|Sincerely,"
        "|Herr|Frau|ich heiße|Monsieur|Madame|je m'appelle|Señor|Señora|me llamo"
    ),
    "email": "email|Email:|write to|contact",
    "ip": "host|IP|address|client",
    "card": "card|Card:|card number|Karte|carte|tarjeta",
    "phone": "call|Call|phone|Phone:|Tel.|tel:|mobile|fax|Telefon|téléphone|teléfono",
    None: (
        "this is|it is|made by|under the|the|in|version|Version|order|page|year|costs|invoice"
        "|Chapter|See|build|ISBN|number|from|Note:"
    ),
}

# Value templates per kind: 9 = digit, 8 = integer up to 255, a = lowercase word,
# A = capitalized word, X = uppercase letter, f = hexadecimal digit.
_TEMPLATES = {
    "name": "A|A|A A|A A|A A|A-A|A A A",
    "email": "a@a.a|a.a@a.a|a.99@a9.a.a|A.A@a.a|a9@a.a.a",
    "ip": "8.8.8.8|8.8.8.8|ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff",
    "card": "9999999999999999|9999 9999 9999 9999|9999-9999-9999-9999|9999 999999 99999",
    "phone": (
        "+9 (999) 999-9999|(999) 999-9999|999-999-9999|999.999.9999|999-9999|+99 99 9999 9999"
        "|+99999999999|9999999999"
    ),
    None: (
        "A|A|A|A A|A A|A A A|A A A A A A A A|XXX A A|XX XX-XX|9|99|999|9999|9999 9999|9.9|9.9.9"
        "|99.99|999-9999|9999-99-99|99:99|99999999|9999999999|999-9-99-999999-9|9,999|fffffff"
        "|ffffffffffffffffffffffffffffffffffffffff|99 99|9 99 999|99 99 99 99|9999 9999 9999"
    ),
}

# These kinds are identifiable by format alone, so they are also injected without a cue.
_UNAMBIGUOUS_KINDS = ("email", "ip", "card")
# Fraction of single-word negatives that are repeated consecutively, to mimic low-quality text.
_REPEAT_PROBABILITY = 0.1
_PUNCTUATION = ("", "", "", "", ",", ".", ".", "!", "?")


def _fill_template(template: str, rng: Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "8": lambda: str(rng.randrange(256)),
        "a": random_word,
        "A": lambda: random_word().title(),
        "X": lambda: rng.choice(string.ascii_uppercase),
        "f": lambda: rng.choice("0123456789abcdef"),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_mentions(kind: str | None, rng: Random) -> list[tuple[str, str]]:
    """Return a ``(cue, text)`` pair for each mention of one synthetic entity."""
    value = _fill_template(rng.choice(_TEMPLATES[kind].split("|")), rng)
    if kind is None and " " not in value and rng.random() < _REPEAT_PROBABILITY:
        return [("", " ".join([value] * rng.randint(2, 30)))]
    is_cue_optional = kind is None or kind in _UNAMBIGUOUS_KINDS or value[0] in "+("
    cue = (
        ""
        if is_cue_optional and rng.random() < 0.5
        else rng.choice(_CUES[kind].split("|"))
    )
    variants = [value, value.split()[-1]] if value[0].isupper() else [value]
    repeats = rng.choice((0, 0, 1, 1, 2, 3, 5))
    return [(cue, value), *(("", rng.choice(variants)) for _ in range(repeats))]


def inject_synthetic_pii(excerpt: str, rng: Random) -> tuple[str, list[Span]]:
    """Inject synthetic PII and hard negatives into ``excerpt``; return the text and PII spans."""
    words = excerpt.split()
    kinds = [None, None, rng.choice(("name", "phone")), rng.choice(list(_CUES))]
    parts = [(position, "", word, None, "") for position, word in enumerate(words)]
    for kind in kinds:
        for cue, value in _generate_mentions(kind, rng):
            suffix = rng.choice(_PUNCTUATION)
            # Add a filler word when the excerpt is too short to keep mentions separated.
            suffix += f" {_fill_template('a', rng)}" * (len(words) < 20)
            parts.append((rng.uniform(-1, len(words)), cue, value, kind, suffix))
    text, spans = "", []
    for _, cue, value, kind, suffix in sorted(parts, key=lambda part: part[0]):
        text += f"{cue} " if cue else ""
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += f"{value}{suffix} "
    return text, spans

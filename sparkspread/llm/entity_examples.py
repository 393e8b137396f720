"""Synthetic entities inserted into real sentences, for training the entity tagger when no annotations exist.

An entity is introduced once with cue words and mentioned again without them. Negative examples, such as places
and order numbers, are also repeated without cues, so only the skip edges can distinguish the two.
"""

import random
import re
from collections.abc import Sequence
from itertools import cycle, islice
from string import punctuation

from sparkspread.llm.spans import Span

# English, German, French and Spanish templates that introduce each entity type; the None key holds the negatives.
# Braces mark the entity. G and N are a synthetic given name and surname, H a house number and D a longer number.
ENTITY_TEMPLATES = {
    "person": (
        "Mr {N}",
        "Mr. {G N}",
        "Mrs {N}",
        "Mrs. {G N}",
        "Ms {G N}",
        "Ms. {N}",
        "Dr {N}",
        "Dr. {G N}",
        "Dr. {N}",
        "Prof. {N}",
        "Dear {N},",
        "Dear {G N},",
        "my name is {G N}",
        "Name: {G N}",
        "signed by {G N}",
        "Regards, {G N}",
        "Herr {N}",
        "Frau {G N}",
        "Frau {N}",
        "ich heiße {G N}",
        "Monsieur {N}",
        "Madame {G N}",
        "Mme {N}",
        "je m'appelle {G N}",
        "Sr. {N}",
        "Sra. {G N}",
        "señor {G N}",
        "señora {N}",
        "me llamo {G N}",
    ),
    "address": (
        "{H N Street}",
        "{H N Road}",
        "{H N Avenue}",
        "{H N Lane}",
        "lives at {H N Street}",
        "address: {H N Road}",
        "{N Straße H}",
        "wohnt {N Straße H}",
        "{H Rue N}",
        "habite {H Boulevard N}",
        "{Calle N H}",
        "{Avenida N H}",
    ),
    "number": (
        "SSN {D}",
        "SSN: {D}",
        "passport {D}",
        "passport number {D}",
        "account number {D}",
        "phone {D}",
        "Phone: {D}",
        "Tel. {D}",
        "mobile {D}",
        "Telefon {D}",
        "Ausweis {D}",
        "téléphone {D}",
        "passeport {D}",
        "teléfono {D}",
        "DNI {D}",
    ),
    None: (
        "{N}",
        "{G N}",
        "in {N}",
        "the {G N}",
        "{N} Company",
        "city of {N}",
        "{H N}",
        "{N H}",
        "{D}",
        "order {D}",
        "version {D}",
        "page {H}",
        "is {G N}",
        "by {G N}",
        "number {D}",
        "at {H}",
    ),
}

# Negatives that appear near a cue word used in a different sense or in the previous sentence.
HARD_NEGATIVE_TEMPLATES = (
    "its name. {N}",
    "name of {N}",
    "name it. {N}",
    "the name changed. {N}",
    "signed it. {N}",
    "signed. {N}",
    "for me. {N}",
    "me too. {N}",
    "so dear. {N}",
    "their lives. {N}",
    "the road. {N}",
    "the street ends. {N}",
)
HARD_NEGATIVE_FRACTION = 0.12

NUMBER_FORMATS = ("###-##-####", "###-###-####", "#########", "########", "####/######")
TRAILING_PUNCTUATION = ("", "", "", "", ",", ",", ".", ".", ":")
REPEATS = (0, 0, 1, 2, 3, 6)
CONTEXT_WORDS = 40

# Every nth background text is also used in full, so the model learns that repetition alone does not imply an entity.
WHOLE_TEXT_STEP = 4

Example = tuple[str, list[Span]]

_SYLLABLES = [
    consonant + vowel for consonant in "bdfghjklmnprstvwz" for vowel in "aeiou"
]


def _generate_mentions(
    label: str | None, template: str, rng: random.Random
) -> list[tuple[str, str | None]]:
    """Fill the template with a random entity and optionally add repeat mentions without cue words."""
    values = {name: "".join(rng.choices(_SYLLABLES, k=3)).capitalize() for name in "GN"}
    values["H"] = str(rng.randrange(1, 400))
    values["D"] = re.sub(
        "#", lambda _: str(rng.randrange(10)), rng.choice(NUMBER_FORMATS)
    )
    forms = (
        ["{D}"]
        if "{D}" in template
        else [*["{N}"] * 6, "{N}'s", f"{{{values['N'].upper()}}}"]
    )
    repeats = rng.choices(forms, k=0 if label == "address" else rng.choice(REPEATS))
    mentions = [
        re.sub(r"\b[GNHD]\b", lambda match: values[match[0]], form)
        for form in (template, *repeats)
    ]
    return [
        (mention.rstrip(",") + rng.choice(TRAILING_PUNCTUATION), label)
        for mention in mentions
    ]


def _build_example(
    context: list[str], mentions: list[tuple[str, str | None]], rng: random.Random
) -> Example:
    """Insert the mentions into `context` at random positions, favouring sentence starts and the end of the text."""
    sentence_starts = [
        0,
        *(index + 1 for index, word in enumerate(context) if word.endswith(".")),
    ]
    insertions: dict[int, tuple[str, str | None]] = {}
    while len(insertions) < len(mentions):
        candidates = (
            rng.choice(sentence_starts) + rng.randrange(2),
            rng.randrange(len(context)),
            len(context),
        )
        insertions.setdefault(
            min(rng.choices(candidates, (5, 5, 1))[0], len(context)),
            mentions[len(insertions)],
        )
    parts: list[tuple[str, str | None]] = [
        (re.sub("[{}]", "", word.lower() if index in sentence_starts else word), None)
        for index, word in enumerate(context)
    ]
    for index in sorted(insertions, reverse=True):
        parts.insert(index, insertions[index])
    text, spans = "", []
    for part, label in parts:
        if label:
            spans.append(
                (label, len(text) + part.index("{"), len(text) + part.index("}") - 1)
            )
        plain = re.sub("[{}]", "", part)
        text += (
            plain[:1].upper() + plain[1:] if not text or text.endswith(". ") else plain
        ) + " "
    return text, spans


def _remove_cue_words(texts: Sequence[str]) -> list[str]:
    """Remove cue words so that real, unlabelled entities in the texts do not contradict the synthetic labels."""
    words = {
        label: set(re.findall(r"[\w']{2,}", " ".join(group).lower()))
        for label, group in ENTITY_TEMPLATES.items()
    }
    cues = set().union(*words.values()) - words[None]
    return [
        " ".join(
            word for word in text.split() if word.lower().strip(punctuation) not in cues
        )
        for text in texts
    ]


def generate_synthetic_examples(
    backgrounds: Sequence[str], count: int, seed: int = 42
) -> list[Example]:
    """Generate `count` examples with one entity and one negative each, plus some with no entities.

    All background text is treated as non-entity.
    """
    rng, backgrounds = random.Random(seed), _remove_cue_words(backgrounds)
    templates = cycle(
        [
            (label, template)
            for label, group in ENTITY_TEMPLATES.items()
            if label
            for template in group
        ]
    )
    examples: list[Example] = [
        (background, []) for background in backgrounds[::WHOLE_TEXT_STEP]
    ]
    for background, (label, template) in islice(
        zip(cycle(backgrounds or [""]), templates), count
    ):
        words = background.split()
        start = rng.randrange(max(len(words) - CONTEXT_WORDS, 0) + 1)
        padding = [
            "".join(rng.choices(_SYLLABLES, k=3)) + "." * (rng.random() < 0.1)
            for _ in range(CONTEXT_WORDS)
        ]
        negative_template = rng.choice(
            HARD_NEGATIVE_TEMPLATES
            if rng.random() < HARD_NEGATIVE_FRACTION
            else ENTITY_TEMPLATES[None]
        )
        mentions = _generate_mentions(label, template, rng) + _generate_mentions(
            None, negative_template, rng
        )
        examples.append(
            _build_example(
                [*words[start : start + CONTEXT_WORDS], *padding][:CONTEXT_WORDS],
                mentions,
                rng,
            )
        )
    return examples
